"""Detect and redact credentials, including those whose parts look harmless in isolation.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are always reported. Weak
patterns, such as a username or a random-looking string, produce too many false positives on their own. They are
reported only when an interval join finds a complementary part nearby in the same scope (a paragraph or ``[section]``).
"""

from __future__ import annotations

import functools
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from dinertrail.llm.columns import let, null_to_empty
from dinertrail.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """A detection rule for one kind of credential part.

    Attributes:
        pattern: Regex whose first group captures the part. The group must end where the full match ends.
        min_length: Minimum length of the captured part. Shorter matches are dropped.
        needs: Substrings of which every match contains at least one. Used as a cheap prefilter for the regex.
    """

    name: str
    role: str | None
    strong: bool
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ("",)


def _build_assignment_pattern(
    name: str,
    role: str,
    strong: bool,
    key_regex: str,
    value_chars: str,
    min_length: int,
) -> CredentialPattern:
    return CredentialPattern(
        name,
        role,
        strong,
        rf"""(?i:{key_regex})["']? *[:=] *["']?({value_chars}+)""",
        min_length,
        (":", "="),
    )


_SERVICE_SCHEMES = (
    r"postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|s3"
)
_KEY_CHARACTER = r"[\w+/-]"
_MIXED_CHARACTER_LOOKAHEADS = "".join(
    rf"(?={_KEY_CHARACTER}*[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
)

CREDENTIAL_PATTERNS = (
    _build_assignment_pattern(
        "assign",
        SECRET,
        True,
        "password|passwd|secret|token|api_?key",
        r"[A-Za-z0-9+/_.=-]",
        8,
    ),
    CredentialPattern(
        "access", IDENTIFIER, True, r"(AKIA[A-Z0-9]{12,})", needs=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, True, r"([0-9a-f]{32,})"),
    CredentialPattern(
        "url_password", SECRET, True, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", needs=("://",)
    ),
    CredentialPattern(
        "random_key",
        SECRET,
        False,
        rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{20}}){_MIXED_CHARACTER_LOOKAHEADS}({_KEY_CHARACTER}{{20,}}+)",
        needs=tuple("0123456789"),
    ),
    _build_assignment_pattern(
        "password", SECRET, False, r"pass(?:word|wd|phrase)?|pwd", r"""[^\s"',;]""", 4
    ),
    _build_assignment_pattern(
        "account",
        IDENTIFIER,
        False,
        r"user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?",
        r"[\w.@-]",
        3,
    ),
    _build_assignment_pattern(
        "host",
        ENDPOINT,
        False,
        r"host(?:name)?|endpoint(?:_url)?|server",
        r"[\w.:/-]",
        4,
    ),
    CredentialPattern(
        "service_url",
        ENDPOINT,
        False,
        rf"(?i:{_SERVICE_SCHEMES})://(?:[^\s/@]*+@)?([\w.:/-]+)",
        needs=("://",),
    ),
)

_SCOPE_BREAK = CredentialPattern(
    "scope_break", None, False, r"(\n[ \t\r]*+)(?=\n|\[[\w .-]{1,80}\]\r?\n)"
)
_CHUNK_SIZE = 1024


def find_credentials(docs: DataFrame, link_distance: int = LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of credential parts in the full ``text`` of each row, including duplicates.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. It is ``linked`` if a complementary
    part is within ``link_distance``, where a secret complements an identifier or an endpoint. Matches of the same
    kind are leftmost and non-overlapping. Different kinds may overlap, but a weak match contained in a strong one is
    dropped. Spans are sorted by start, with ties broken by ``CREDENTIAL_PATTERNS`` order. ``match_start`` is the
    offset of the full match, including any prefix such as ``password=``.

    Null or empty text has no spans, null ids are preserved, and empty input returns no rows.
    """
    projected = materialize(
        docs.select(
            "doc_id", when(_may_contain_credentials(), col("text")).alias("text")
        )
    )
    return _with_spans(projected, link_distance).select("row.doc_id", "spans")


def redact_credentials(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    link_distance: int = LINK_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each group of overlapping or adjacent credential spans in ``text`` with ``placeholder``.

    All rows and columns are preserved. Rows without spans, including those with null text, are unchanged. In redacted
    rows, ``length_column`` is set to the new text length. Only rows that may contain a credential are shuffled.
    """

    def with_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if length_column is None:
            return row
        return row.withField(
            length_column, length(text).cast(docs.schema[length_column].dataType)
        )

    redacted_row = when(
        size("spans") > 0, let(_redact_spans(col("row.text"), placeholder), with_text)
    )
    return _with_spans(docs, link_distance).select(
        inline(array(coalesce(redacted_row, "row")))
    )


def _may_contain_credentials() -> Column:
    """Return whether the text matches a strong or secret pattern. Without such a match, no span can be reported."""
    text = null_to_empty("text")
    conditions = [
        functools.reduce(operator.or_, map(text.contains, rule.needs))
        & text.rlike(rule.pattern)
        for rule in CREDENTIAL_PATTERNS
        if rule.strong or rule.role == SECRET
    ]
    return functools.reduce(operator.or_, conditions)


def _with_spans(docs: DataFrame, link_distance: int) -> DataFrame:
    """Return each ``row`` with its ``spans`` and, per span, ``covered_to``: the maximum end of all preceding spans."""
    row = struct("*").alias("row")
    candidates = materialize(
        docs.filter(_may_contain_credentials()).select(
            row, monotonically_increasing_id().alias("no")
        )
    )
    matches = _filter_reportable_matches(
        materialize(_extract_matches(candidates)), link_distance
    )

    preceding_window = (
        Window.partitionBy("no")
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("kind", "start", "end", "linked", "match_start").alias("span")
    entry = struct("start", "kind_no", span, "covered_to")
    spans_by_row = (
        matches.withColumn("covered_to", F.max("end").over(preceding_window))
        .groupBy("no")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    non_candidates = docs.filter(~_may_contain_credentials()).select(row)
    all_rows = candidates.join(spans_by_row, "no", "left").unionByName(
        non_candidates, allowMissingColumns=True
    )
    return all_rows.select(
        "row", coalesce("entries.span", array()).alias("spans"), "entries.covered_to"
    )


def _extract_matches(candidates: DataFrame) -> DataFrame:
    """Extract every match with its offsets and ``scope``. Offsets are running sums of match and gap lengths."""
    text = col("row.text")

    def find_matches(rule_index: int, rule: CredentialPattern) -> Column:
        matches, groups = (
            regexp_extract_all(text, lit(rule.pattern), group) for group in (0, 1)
        )
        zipped = arrays_zip(
            split(text, rule.pattern).alias("gap"),
            matches.alias("whole"),
            groups.alias("part"),
        )
        return transform(
            zipped,
            lambda match, index: struct(
                lit(rule_index).alias("kind_no"),
                index.alias("index"),
                (length(match["gap"]) + length(match["whole"])).alias("advance"),
                length(match["part"]).alias("length"),
                length(match["whole"]).alias("match_length"),
            ),
        )

    rules = (*CREDENTIAL_PATTERNS, _SCOPE_BREAK)
    name, role, strong, min_length = (
        lit([getattr(rule, field) for rule in rules])[col("kind_no")]
        for field in ("name", "role", "strong", "min_length")
    )
    doc_window = Window.partitionBy("no").orderBy("start")
    return (
        candidates.select(
            "no",
            inline(concat(*[find_matches(i, rule) for i, rule in enumerate(rules)])),
        )
        .filter(isnotnull("length"))
        .repartition("no")
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("no", "kind_no").orderBy("index")),
        )
        .filter(col("length") >= min_length)
        .withColumns(
            {
                "start": col("end") - col("length"),
                "kind": name,
                "role": role,
                "strong": strong,
            }
        )
        .withColumn(
            "scope", count_if(col("kind") == _SCOPE_BREAK.name).over(doc_window)
        )
        .filter(col("kind") != _SCOPE_BREAK.name)
        .withColumn("match_start", col("end") - col("match_length"))
        .select(
            "no",
            "scope",
            "kind_no",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "match_start",
        )
    )


def _filter_reportable_matches(matches: DataFrame, link_distance: int) -> DataFrame:
    """Keep strong matches, and linked weak matches that are not contained in a strong one.

    The self-join is binned by text offset, so each match is compared with only a few neighbours.
    """

    def explode_bins(alias: str, margin: int) -> DataFrame:
        first, last = (
            floor(pos / max(link_distance, 1))
            for pos in (col("start") - margin, col("end") + margin)
        )
        return matches.select(
            "no",
            "scope",
            struct("*").alias(alias),
            explode(sequence(first, last)).alias("at"),
        )

    current, other = col("own"), col("other")
    gap = greatest(current["start"] - other["end"], other["start"] - current["end"])
    is_linked = (
        (current["role"] == SECRET) != (other["role"] == SECRET)
    ) & gap.between(0, link_distance)
    is_enclosed = (
        other["strong"]
        & (other["start"] <= current["start"])
        & (other["end"] >= current["end"])
    )
    return (
        explode_bins("own", link_distance)
        .join(explode_bins("other", 0), ["no", "scope", "at"])
        .groupBy("own")
        .agg(bool_or(is_linked).alias("linked"), bool_or(is_enclosed).alias("enclosed"))
        .filter(current["strong"] | (col("linked") & ~col("enclosed")))
        .select("own.*", "linked")
    )


def _redact_spans(text: Column, placeholder: str) -> Column:
    """Replace the spans in ``text`` with ``placeholder``.

    The cost of a substring grows with its offset, so the segments between spans are read from fixed-size chunks.
    """

    def rebuild_text(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, n_chunks = (
                floor(n_chars / _CHUNK_SIZE).cast("int")
                for n_chars in (start, end - start)
            )
            chunk_text = concat_ws("", F.slice(chunks, first_chunk + 1, n_chunks + 2))
            return substr(
                chunk_text,
                (start % _CHUNK_SIZE + 1).cast("int"),
                (end - start).cast("int"),
            )

        def render_segment(span: Column, covered_to: Column) -> Column:
            starts_group = span["start"] > coalesce(covered_to, lit(-1))
            preceding_text = slice_text(coalesce(covered_to, lit(0)), span["start"])
            return when(starts_group, concat(preceding_text, lit(placeholder)))

        tail = slice_text(array_max("spans.end"), length(text))
        return concat_ws("", zip_with("spans", "covered_to", render_segment), tail)

    return let(
        regexp_extract_all(text, lit(rf"(?s).{{1,{_CHUNK_SIZE}}}"), 0), rebuild_text
    )
