"""Corpus token counts and truncation statistics for different context limits.

The corpus is tokenized once and aggregated into an exact histogram of document lengths. All statistics come from its
suffix sums without another pass. The histogram is small: ``T`` tokens allow at most ``sqrt(2 T) + 1`` distinct lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from dinertrail.llm.batches import split_by_text_size
from dinertrail.llm.tokenizing import BATCH_BYTES, BatchEncoder, broadcast_tokenizer
from dinertrail.operators.ordering import SortedGroups, lead, running_sum
from dinertrail.storage.scratch import materialize

_SUFFIX_SUMS = ("docs_at_least", "tokens_at_least")


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, including duplicates. Null or empty ``text`` has 0 tokens."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_broadcast.value)
        for batch in split_by_text_size(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": encoder.encode(batch["text"]).lengths(),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        count_partition, "doc_id bigint, n_tokens bigint"
    )


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens.

    Every row of ``docs`` is counted, regardless of its id or text size; null and empty texts have length 0.
    Empty input returns no rows.

    Returns:
        ``n_docs`` of that length; the suffix sums ``docs_at_least`` and ``tokens_at_least``; ``truncated_tokens``,
        the total after truncating documents to that length; ``share_at_most``, the cumulative fraction of documents;
        ``shorter_length``, the next smaller length; and ``total_docs`` and ``total_tokens``.
    """
    by_length = count_tokens(docs, tokenizer_path).groupBy(
        col("n_tokens").alias("length")
    )
    counts = materialize(by_length.agg(count("*").alias("n_docs")))
    length, n_docs = col("length"), col("n_docs")
    totals = counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (lit(total).cast("bigint") for total in totals)
    cumulative = SortedGroups(counts, [], [-length]).with_folds(
        counts,
        docs_at_least=running_sum(n_docs),
        tokens_at_least=running_sum(length * n_docs),
        shorter_length=lead(length),
    )
    return cumulative.select(
        "length",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        (total_tokens - col("tokens_at_least") + length * col("docs_at_least")).alias(
            "truncated_tokens"
        ),
        ((total_docs - col("docs_at_least") + n_docs) / total_docs).alias(
            "share_at_most"
        ),
        "shorter_length",
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``, or no rows for an empty corpus."""
    limit = col("context_limit")
    exceeds_limit = col("length") > limit
    # Suffix sums decrease with length, so their maximum is the value at the first length above the limit.
    long_docs, long_doc_tokens = (
        F.max(when(exceeds_limit, col(name)).otherwise(0)) for name in _SUFFIX_SUMS
    )
    lost = long_doc_tokens - limit * long_docs
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            long_docs.alias("docs_cut"),
            (F.max("total_tokens") - lost).alias("tokens_kept"),
            lost.alias("tokens_lost"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact ``length`` quantile for each probability (``share``), or no rows for an empty corpus.

    Each quantile is the smallest length whose cumulative fraction of documents is at least ``share``.
    """
    decimal_probabilities = array(
        *[lit(Decimal(str(probability))) for probability in probabilities]
    )
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .filter(docs_at_most >= col("share") * col("total_docs"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )
