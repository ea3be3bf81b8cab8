"""Column expressions for IDs and hashes. IDs arrive as strings, sometimes formatted as floats."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    isnotnull,
    lit,
    regexp_replace,
    regexp_substr,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from dinertrail.schemas import EVENT


def has_non_null_keys(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return functools.reduce(operator.and_, [isnotnull(key) for key in keys])


def normalize_id(column: Column | str) -> Column:
    """Strip the trailing ``.0`` from float-formatted IDs such as ``7.0``, leaving other strings unchanged."""
    return regexp_replace(column, r"\A([0-9]+)\.0\z", "$1")


def parse_bigint(column: Column | str) -> Column:
    """Parse digits with an optional minus sign and ``.0`` suffix as a bigint. Return null for anything else."""
    return regexp_substr(column, lit(r"\A-?[0-9]+(?=(?:\.0)?\z)")).try_cast("bigint")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns.

    Spark's hash skips nulls, so the row's string representation is included to capture null positions.
    """
    return xxhash64(*columns, struct(*columns).cast("string"))


def content_digest(row_hashes: Column) -> Column:
    """Aggregate row hashes into a checksum that is order-independent but sensitive to duplicates."""
    return concat_ws(":", count("*"), F.sum(row_hashes.cast("decimal(20, 0)")))


def event_fingerprint() -> Column:
    """Return a 32-byte digest that is identical for duplicate deliveries of a raw event.

    Comparing digests avoids shuffling the parameter arrays, which make up most of the data. Events are serialized
    as JSON because it distinguishes null from empty values at every nesting level.
    """
    return unhex(sha2(to_json(struct(*EVENT.names), {"ignoreNullFields": "true"}), 256))
