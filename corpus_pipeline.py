"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Every stage accepts null ids, duplicate rows, very long texts, extra columns and empty
input; see the stage docstrings for how these are handled.
"""

from __future__ import annotations

import argparse
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dinertrail.llm import packing
from dinertrail.llm.credentials import redact_credentials
from dinertrail.llm.decontamination import drop_contaminated
from dinertrail.llm.near_duplicates import drop_near_duplicates
from dinertrail.llm.quality import filter_by_policy
from dinertrail.llm.queries import load_abusive_words, read_texts
from dinertrail.session import build_session
from dinertrail.storage.scratch import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty ones. Does not deduplicate."""
    return filter_by_policy(docs, abusive_words=load_abusive_words(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping each group's smallest id (nulls last).

    Documents with no words never match other documents and are kept once per id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_texts(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_credentials(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences of up to 1,024 tokens with their ``doc_ids``. Null text counts as empty."""
    return packing.assemble_sequences(
        packing.pack_pieces(packing.tokenize_and_split(docs))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(functools.partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, benchmark.parquet and perhaps labels.parquet",
    )
    parser.add_argument("out", help="new folder for the sequences")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.data).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
