"""The blocklist for the ``abuse`` quality rule, and helpers to extend it to other languages from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    btrim,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    length,
    lit,
    lower,
    median,
    regexp_extract_all,
    transform,
    xxhash64,
    zeroifnull,
)

from dinertrail.llm.columns import null_to_empty
from dinertrail.storage.scratch import intermediates_released, materialize

# Common English insults.
ABUSIVE_WORDS = tuple("""
    asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid trash worthless
    """.split())

_MAX_WORD_LENGTH = 40


def as_listed(word: Column) -> Column:
    """Normalize a word for blocklist matching by lowercasing it and stripping surrounding punctuation."""
    return lower(btrim(word, lit(".,!?;:\"'()")))


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 5_000,
    min_docs: int = 4,
    min_ratio: int = 3,
    max_words: int = 5_000,
) -> tuple[str, ...]:
    """Return the words that are indicative of documents labelled ``toxic`` = 1, in sorted order.

    Exact and near duplicates of a toxic text have a combined weight of about one document, so repetition does not
    cause its ordinary words to be learned. Duplicate rows count once and texts are not truncated. Null ids, null
    labels and ids with conflicting labels are ignored, and null text is treated as empty. The result is empty unless
    both classes are present.

    Args:
        sample_size: Maximum number of labelled ids to use, sampled by hash.
        min_docs: Minimum number of toxic documents that must contain a word.
        min_ratio: Minimum ratio of toxic to harmless documents containing a word. Both thresholds are scaled up if
            more than 20% of the sample is toxic.
        max_words: Maximum number of words to return. The most frequent are kept, with ties broken alphabetically.
    """
    resolved_labels = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            bool_or(col("toxic") == 1).alias("toxic"),
            bool_or(col("toxic") == 0).alias("harmless"),
        )
        .filter("toxic != harmless")
    )
    with intermediates_released():
        sample = materialize(
            resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
        )
        n_toxic, n_harmless = sample.agg(
            count_if("toxic"), count_if("harmless")
        ).first()
        if not (n_toxic and n_harmless):
            return ()
        words = transform(
            regexp_extract_all(null_to_empty("text"), lit(r"\S+"), 0), as_listed
        ).alias("words")
        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        tokenized = materialize(labelled.select("doc_id", "toxic", words))
        toxic = tokenized.filter("toxic")
        word = explode(array_distinct("words")).alias("word")

        weighted = (
            toxic.select("doc_id", word)
            .distinct()
            .join(broadcast(_compute_duplicate_weights(toxic)), "doc_id")
        )
        toxic_counts = weighted.groupBy("word").agg(F.sum("weight").alias("n_docs"))
        # Adjust for class balance: the higher the toxic share, the more words occur only in toxic documents by chance.
        scale = max(1.0, 4 * n_toxic / n_harmless)
        candidates = toxic_counts.filter(
            (col("n_docs") >= scale * min_docs)
            & length("word").between(1, _MAX_WORD_LENGTH)
        )
        top_words = (
            candidates.join(
                tokenized.filter("NOT toxic").select(word).groupBy("word").count(),
                "word",
                "left",
            )
            .filter(col("n_docs") >= scale * min_ratio * zeroifnull("count"))
            .orderBy(desc("n_docs"), "word")
            .limit(max_words)
        )
        return tuple(sorted(row["word"] for row in top_words.collect()))


def _compute_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Weight each ``doc_id`` by the inverse of the median document frequency of its word trigrams."""
    words = col("words")
    trigram_hashes = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    return (
        docs.select("doc_id", explode(trigram_hashes).alias("phrase"))
        .distinct()
        .withColumn("n_ids", count("*").over(Window.partitionBy("phrase")))
        .groupBy("doc_id")
        .agg((1 / median("n_ids")).alias("weight"))
    )
