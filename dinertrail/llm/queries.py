"""Queries that run the text operators on a data directory with production settings and return flat columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dinertrail.llm import packing, quality, warc
from dinertrail.llm.abusive_words import ABUSIVE_WORDS, learn_abusive_words
from dinertrail.llm.capture_index import CaptureIndex
from dinertrail.llm.chats import render_chats
from dinertrail.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from dinertrail.llm.decontamination import compute_benchmark_overlap
from dinertrail.llm.licenses import scan_licenses
from dinertrail.llm.minhash import SimilarityConfig
from dinertrail.llm.near_duplicates import find_duplicate_groups
from dinertrail.llm.token_counts import compute_length_histogram
from dinertrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from dinertrail.storage.files import Folder
from dinertrail.storage.scratch import new_scratch_path, materialize

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_abusive_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the default abusive words, plus words learned from the ``labels`` table if it exists."""
    if not Folder(spark, data_dir).has("labels.parquet"):
        return ABUSIVE_WORDS
    docs, labels = (
        read_texts(spark, data_dir, name) for name in ("documents", "labels")
    )
    return (*ABUSIVE_WORDS, *learn_abusive_words(docs, labels))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact histogram of document lengths in tokens, with totals, quantiles and truncation statistics."""
    return compute_length_histogram(read_texts(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with loss spans, excluding snapshots of longer conversations."""
    rendered = render_chats(read_texts(spark, data_dir, "conversations"))
    return rendered.withColumn(
        "loss_spans", _format_spans(col("loss_spans"), "start", "end")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    overlap = compute_benchmark_overlap(
        read_texts(spark, data_dir, "documents"),
        read_texts(spark, data_dir, "benchmark"),
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("spans"), "start", "end").alias("word_spans"),
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a tree model trained on the labelled URLs."""
    return classify_urls(pages, train_url_model(labelled_urls), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(read_texts(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, if any."""
    return scan_licenses(read_texts(spark, data_dir, "documents")).withColumn(
        "licenses", concat_ws(",", "licenses")
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three base kinds.

    Spans of a base kind cover the full regex match, so an assignment span starts at the variable name.
    """
    base_kinds = ("assign", "access", "hex")
    spans = col("spans")
    fields = ("kind", "start", "end")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def normalize_span(span: Column) -> Column:
        start = when(span["kind"].isin(*base_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        kind_order = array_position(
            lit([pattern.name for pattern in CREDENTIAL_PATTERNS]), span["kind"]
        )
        other_fields = [span[name].alias(name) for name in ("kind", "end", "linked")]
        return struct(start.alias("start"), kind_order.alias("kind_no"), *other_fields)

    findings = find_credentials(read_texts(spark, data_dir, "documents"))
    return findings.withColumn(
        "spans", sort_array(transform(spans, normalize_span))
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_spans(filter_spans(*base_kinds), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, *fields).alias("spans"),
        size(array_remove("spans.linked", False)).cast("bigint").alias("n_linked"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality metrics and add the results of the minimal and current policies."""
    docs = read_texts(spark, data_dir, "documents")
    metrics = materialize(
        quality.compute_quality_metrics(docs, load_abusive_words(spark, data_dir))
    )
    results = quality.apply_policy(metrics).withColumn(
        "base_failed", quality.MINIMAL_POLICY.failures() != 0
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*dict.fromkeys([*leading_cols, *results.columns]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index the pages, then read each one back through the index and return its record metadata."""
    pages = read_texts(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archives")
    archives = warc.write_archives(pages, archive_dir)
    index = CaptureIndex.build(
        warc.list_captures(archives, archive_dir), f"{archive_dir}/index"
    )
    return warc.read_captures(index.look_up(pages), archive_dir).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by 85% three-word shingle similarity and flag the one to keep in each cluster."""
    groups = find_duplicate_groups(
        read_texts(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _format_spans(spans: Column, *fields: str) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *[span[field] for field in fields])
        ),
    )
