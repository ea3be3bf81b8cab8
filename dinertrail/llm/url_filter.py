"""Classify pages as allowed or blocked based on their URL alone.

Hand-written rules take precedence. The remaining URLs are scored by gradient-boosted trees over lexical features.
The trees are trained on labelled URLs, so they generalise to hosts that are not on any list.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
    xxhash64,
)

from dinertrail.llm.columns import ascii_lower, null_to_empty
from dinertrail.operators.skew import look_up
from dinertrail.storage.files import Folder
from dinertrail.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Suffix statistics with up to this many rows are broadcast. Larger tables use a salted join.
MAX_BROADCAST_SUFFIXES = 50_000

# Pseudo-count that smooths each suffix's block rate, keeping rare suffixes close to the overall rate.
_SMOOTHING = 20

# The last label of a host, without the port. A label has at most 63 characters.
_HOST_SUFFIX_PATTERN = r"(?:^|\.)([^.:]{1,63})\.?(?::[0-9]*)?\z"


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """A URL classifier fitted by ``train_url_model``.

    Attributes:
        trees: The GBT model, or None if the training data had no labels or only one class.
        suffixes: The labelled URL count and smoothed block rate for each host ``suffix``.
        block_rate: The fraction of all labelled URLs that are blocked.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def save(self, path: str) -> None:
        """Save the model to a new folder."""
        folder = Folder(self.suffixes.sparkSession, path)
        self.suffixes.write.parquet(folder.child("suffixes"))
        if self.trees:
            self.trees.save(folder.child("trees"))
        folder.write_text("block_rate", repr(self.block_rate))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        """Load a saved model."""
        folder = Folder(spark, path)
        trees = (
            GBTClassificationModel.load(folder.child("trees"))
            if folder.has("trees")
            else None
        )
        return cls(
            trees,
            spark.read.parquet(folder.child("suffixes")),
            float(folder.read_text("block_rate")),
        )


def train_url_model(
    labelled_df: DataFrame,
    rows_per_class: int = 100_000,
    n_trees: int = 12,
    depth: int = 4,
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``. Unlabelled rows are ignored; duplicates count.

    Suffix statistics are computed over all rows. The trees are fitted on a hash-based sample of at most
    ``rows_per_class`` URLs per class, weighted to represent the full dataset.
    """
    parsed = labelled_df.filter("blocked IS NOT NULL").select("blocked", *_url_parts())
    by_suffix = parsed.groupBy("suffix")
    counts = materialize(
        by_suffix.agg(count("*").alias("n"), count_if("blocked").alias("n_blocked"))
    )
    total, n_blocked = (
        value or 0 for value in counts.agg(F.sum("n"), F.sum("n_blocked")).first()
    )
    block_rate = n_blocked / max(total, 1)
    smoothed_rate = (col("n_blocked") + _SMOOTHING * block_rate) / (
        col("n") + _SMOOTHING
    )
    suffixes = counts.select(
        "suffix",
        col("n").alias("suffix_urls"),
        smoothed_rate.alias("suffix_block_rate"),
    )
    model = UrlModel(None, suffixes, block_rate)
    if n_blocked in (0, total):
        return model

    def sample_class(blocked: bool, class_size: int) -> DataFrame:
        class_df = parsed.filter(col("blocked") == blocked)
        if class_size > rows_per_class:
            class_df = class_df.filter(
                pmod(xxhash64("url"), class_size) < rows_per_class
            )
        return class_df.limit(rows_per_class).withColumn(
            "weight", lit(max(class_size / rows_per_class, 1.0))
        )

    examples = _with_features(
        sample_class(True, n_blocked).union(sample_class(False, total - n_blocked)),
        model,
        ["url"],
    )
    train_df = materialize(
        examples.select(
            "features", "weight", col("blocked").cast("double").alias("label")
        )
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, weightCol="weight", seed=0
    )
    return model._replace(trees=classifier.fit(train_df))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of every row, including duplicates and rows with a null ``page_id``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased. The path
    runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``, and a null URL is
    scored as an empty string. URLs are never truncated. The longest matching rule applies, with ties broken by rule
    order. Empty input returns no rows.

    Returns:
        ``page_id``, ``host``, ``path``, the matched ``rule`` (its host and path, or null), the ``verdict``, and the
        model's ``block_score``. If no rule matches, a score of at least ``threshold`` blocks the URL.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))

    parsed = pages.select("page_id", *_url_parts())
    if model.trees:
        scored = model.trees.transform(
            _with_features(parsed, model, ["page_id", "url"])
        )
        score = vector_to_array(col("probability"))[1]
    else:
        scored, score = parsed, lit(model.block_rate)
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("block_score", score).select(
        "page_id",
        host,
        path,
        best_match[0].alias("rule"),
        coalesce(best_match[1], model_verdict).alias("verdict"),
        "block_score",
    )


def lexical_features() -> dict[str, Column]:
    """Return the lexical feature expressions over the ``url``, ``host``, ``path`` and ``query`` columns."""

    def match_count(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return match_count(column, pattern) / greatest(length(column), lit(1))

    return {
        "url_length": length("url"),
        "host_length": length("host"),
        "path_length": length("path"),
        "host_depth": match_count("host", r"[^.]+"),
        "path_depth": match_count("path", r"[^/]+"),
        "digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "host_hyphens": match_count("host", "-"),
        "url_entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "n_parameters": match_count("query", r"[^&;]+"),
        "n_tracking_parameters": match_count(
            "query", r"(?:^|[&;])(?:utm_\w+|ref|aff\w*|gclid|fbclid)="
        ),
        "n_escapes": match_count("url", "%"),
    }


def _url_parts() -> list[Column]:
    url = null_to_empty("url")
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    suffix = regexp_extract(ascii_lower(host), _HOST_SUFFIX_PATTERN, 1)
    parts = {
        "url": url,
        "host": ascii_lower(host),
        "path": path,
        "query": query,
        "suffix": suffix,
    }
    return [part.alias(name) for name, part in parts.items()]


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""
    probabilities = transform(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _with_features(
    parsed: DataFrame, model: UrlModel, spread_by: Sequence[str]
) -> DataFrame:
    if model.suffixes.count() <= MAX_BROADCAST_SUFFIXES:
        joined = parsed.join(broadcast(model.suffixes), "suffix", "left")
    else:
        joined = look_up(parsed, model.suffixes, ["suffix"], spread_by)
    suffix_features = [
        coalesce("suffix_urls", lit(0)),
        coalesce("suffix_block_rate", lit(model.block_rate)),
    ]
    features = [
        feature.cast("double")
        for feature in (*lexical_features().values(), *suffix_features)
    ]
    return joined.withColumn("features", array_to_vector(array(*features)))
