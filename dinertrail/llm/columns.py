"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    substring,
    transform,
    translate,
    unhex,
)

_DIGEST_BYTES = 16


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256, used in place of the text in shuffles."""
    truncated_hash = substring(unhex(sha2(null_to_empty(text), 256)), 1, _DIGEST_BYTES)
    # Make the result non-nullable. Spark evaluates a nullable join key a second time for the null check.
    return coalesce(truncated_hash, lit(b""))


def document_key(text_digest: Column | str, id_column: str = "doc_id") -> Column:
    """Build a non-null join key from digest and id, distinguishing both duplicate texts and texts that share an id."""
    return concat(
        text_digest, null_to_empty(col(id_column).cast("string")).cast("binary")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
