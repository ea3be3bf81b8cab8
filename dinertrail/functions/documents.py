"""Column expressions for decoding and parsing whole-file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, from_json, lit, ltrim


def decode_file_content() -> Column:
    """Decode a file's ``content`` as UTF-8 and strip any byte order mark."""
    return ltrim(col("content").cast("string"), lit("\N{ZERO WIDTH NO-BREAK SPACE}"))


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema`` into the ``document`` field of a struct. Check the result with ``is_valid_json``.

    ``from_json`` ignores trailing content after the first value. Wrapping the text as a field of an outer object
    forces the parser to consume the entire input.
    """
    wrapped = concat(lit('{"document":'), text, lit(',"complete":true}'))
    options = {"columnNameOfCorruptRecord": "rejected", "allowSingleQuotes": "false"}
    return from_json(
        wrapped, f"document {schema}, complete boolean, rejected string", options
    )


def is_valid_json(parsed: Column) -> Column:
    """Return whether the input to ``parse_strict_json`` was exactly one JSON value matching the schema."""
    return parsed["complete"].isNotNull() & parsed["rejected"].isNull()
