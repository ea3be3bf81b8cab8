"""Document quality rules, recorded as a table of metrics with a bitmask of failed rules.

Scanning the text is the expensive step, so ``compute_quality_metrics`` evaluates every rule in one pass. A policy is
a mask over the failure bits, so changing the policy or running rule ablations only requires the stored metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dinertrail.llm.abusive_words import ABUSIVE_WORDS, as_listed
from dinertrail.llm.columns import let, null_to_empty
from dinertrail.operators.reshape import with_columns_evaluated_once

# Maps each rule to its failure condition. A rule's position is its bit in stored metrics, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * line_chars",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines AND n_ellipsis_lines > 1",
    "abuse": "n_abusive_words > 1 AND 200 * n_abusive_words > n_words",
}


class QualityPolicy(NamedTuple):
    """A versioned set of rules used to reject documents."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(map(rule_bit, set(self.rules)))

    def failures(self) -> Column:
        """Return ``failed_bits`` masked to the rules this policy enforces."""
        return col("failed_bits").bitwiseAND(self.mask)


MINIMAL_POLICY = QualityPolicy("v1", ("too_short", "repeated_phrases"))
WELL_FORMED_POLICY = QualityPolicy(
    "v2",
    (
        *MINIMAL_POLICY.rules,
        "word_length",
        "symbols",
        "letterless_words",
        "shouting",
        "duplicate_lines",
    ),
)
CURRENT_POLICY = QualityPolicy(
    "v3", (*WELL_FORMED_POLICY.rules, "trailing_ellipses", "abuse")
)
POLICIES = (MINIMAL_POLICY, WELL_FORMED_POLICY, CURRENT_POLICY)


def rule_bit(rule: str) -> int:
    """Return the value of a rule's bit in ``failed_bits``."""
    return 1 << list(RULES).index(rule)


def compute_quality_metrics(
    docs: DataFrame, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Return ``doc_id``, metrics over the full ``text``, and ``failed_bits`` for each row, including duplicates.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. For null or empty text, every
    metric is 0 and only ``too_short`` fails. Null ids are preserved, and empty input returns no rows.
    """
    return _evaluate_rules(docs, struct("doc_id"), abusive_words).select(
        "row.*", "measured.*", "failed_bits"
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag, and comma-separated rejection ``reasons``."""
    reasons = [
        when(policy.failures().bitwiseAND(rule_bit(rule)) != 0, rule)
        for rule in policy.rules
    ]
    columns = {
        "policy": lit(policy.version),
        "kept": policy.failures() == 0,
        "reasons": concat_ws(",", *reasons),
    }
    return metrics.withColumns(columns)


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows that satisfy the policy, with all their columns, in one pass and without a shuffle."""
    return (
        _evaluate_rules(docs, struct("*"), abusive_words)
        .filter(policy.failures() == 0)
        .select("row.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of each ``rule`` under each ``policy`` from counts grouped by ``failed_bits``.

    Returns:
        Whether the rule is ``enforced``; ``docs_failing`` for the rule; ``docs_kept`` and ``words_kept`` for the
        policy; and ``docs_kept_if_toggled`` and ``words_kept_if_toggled``, the totals with only this rule toggled.
        Empty input returns no rows.
    """
    policy_rule_pairs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(policy.mask).alias("mask"),
            lit(rule).alias("rule"),
            lit(rule_bit(rule)).alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]
    mask, bit = col("mask"), col("bit")

    def sum_passing(col_name: str, rule_mask: Column) -> Column:
        return F.sum(
            when(
                col("failed_bits").bitwiseAND(rule_mask) == 0, col(col_name)
            ).otherwise(0)
        )

    return (
        metrics.groupBy("failed_bits")
        .agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy", "rule", (mask.bitwiseAND(bit) != 0).alias("enforced"))
        .agg(
            (F.sum("docs") - sum_passing("docs", bit)).alias("docs_failing"),
            *[
                sum_passing(name, mask).alias(f"{name}_kept")
                for name in ("docs", "words")
            ],
            *[
                sum_passing(name, mask.bitwiseXOR(bit)).alias(f"{name}_kept_if_toggled")
                for name in ("docs", "words")
            ],
        )
    )


def _evaluate_rules(
    docs: DataFrame, passthrough: Column, abusive_words: Sequence[str]
) -> DataFrame:
    """Compute metrics and failure bits, projecting reused expressions as columns so Spark evaluates them once."""
    text = null_to_empty("text")
    tokenized = docs.select(
        passthrough.alias("row"),
        text.alias("text"),
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    prepared = tokenized.withColumn("distinct_lines", array_distinct("lines"))
    metric_cols = _build_metric_columns(abusive_words)
    metrics = prepared.select(
        "row",
        *[column.cast("bigint").alias(name) for name, column in metric_cols.items()],
    )
    failed_bits = sum(
        when(expr(condition), rule_bit(rule)).otherwise(0)
        for rule, condition in RULES.items()
    )
    return with_columns_evaluated_once(
        metrics,
        {"measured": struct(*metric_cols), "failed_bits": failed_bits.cast("bigint")},
    )


def _build_metric_columns(abusive_words: Sequence[str]) -> dict[str, Column]:
    def count_chars(col_name: str) -> Column:
        return length(concat_ws("", col_name))

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def is_abusive(word: Column) -> Column:
        return as_listed(word).isin(list(abusive_words))

    return {
        "n_words": size("words"),
        "word_chars": count_chars("words"),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size("distinct_lines"),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("words")),
        "n_lines": size("lines"),
        "line_chars": count_chars("lines"),
        "dup_line_chars": count_chars("lines") - count_chars("distinct_lines"),
        "n_ellipsis_lines": size(
            F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_letterless_words": count_matches(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_abusive_words": size(F.filter("words", is_abusive)),
    }


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    For fast sorting, each trigram is encoded as one integer with its hash in the high bits and its position in the
    low bits. Only the few trigrams that share a hash are then compared by text.
    """

    def encode_trigram(word: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(word, words[pos + 1], words[pos + 2]), 32).bitwiseOR(
            pos.cast("bigint")
        )

    def decode_trigram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("phrase"),
            pos.alias("at"),
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _keep_duplicate_keys(
        transform(first_words, encode_trigram), lambda encoded: shiftright(encoded, 32)
    )
    duplicates = _keep_duplicate_keys(
        transform(candidates, decode_trigram), lambda trigram: trigram["phrase"]
    )
    covered_positions = transform(
        duplicates, lambda trigram: sequence(trigram["at"], trigram["at"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _keep_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array entries whose key occurs more than once. The key must be the entries' primary sort key."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, index - 1)), key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, has_duplicate)

    return let(sort_array(entries), filter_sorted)
