"""Accessors for event parameters: an array of key-value entries where each value is a struct of four typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    reverse,
    rint,
    size,
    when,
)

from dinertrail.functions.ids import parse_bigint

_BIGINT_LIMIT = float(2**63)


def get_reversed_keys(params: Column) -> Column:
    """Return the parameter keys in reverse order. Compute this once per event and pass it to the lookups below."""
    return reverse(params["key"])


def _find_last_index(reversed_keys: Column, key: Column | str) -> Column:
    """Return the index of the last entry with ``key``, or the array length if the key is missing."""
    return (size(reversed_keys) - array_position(reversed_keys, key)).cast("int")


def get_last_value(params: Column, reversed_keys: Column, key: str) -> Column:
    """Return the value of the last entry with ``key``. Avoids higher-order functions so that codegen still applies."""
    return get(params, _find_last_index(reversed_keys, key))["value"]


def is_last_entry(reversed_keys: Column, entry: Column, index: Column) -> Column:
    """Return whether the entry at ``index`` has a non-null key and is the last occurrence of that key."""
    return index == _find_last_index(reversed_keys, entry["key"])


def as_text(value: Column) -> Column:
    """Return ``string_value``, falling back to ``int_value`` cast to a string."""
    return coalesce(value["string_value"], value["int_value"].cast("string"))


def as_bigint(value: Column) -> Column:
    """Return the first typed field that holds an integer in the 64-bit range, as a bigint."""
    return coalesce(
        parse_bigint(value["string_value"]),
        value["int_value"],
        _to_exact_bigint(value["float_value"]),
        _to_exact_bigint(value["double_value"]),
    )


def _to_exact_bigint(number: Column) -> Column:
    return when(
        (number == rint(number)) & (number < _BIGINT_LIMIT), number.try_cast("bigint")
    )
