"""Column expressions for mapping, imputing and encoding values."""

import math
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.functions.numeric import round_half_even

# Rounding precision at which mathematically equal sines (e.g. 01:00 and 11:00) compare equal.
_CYCLIC_DECIMALS = 14


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_not_in(value: Column, excluded: Collection) -> Column:
    """Check whether the value is not in ``excluded``. Unlike ``~isin``, this is true for nulls."""
    return value.isNull() | ~value.isin(*excluded)


def nullify_placeholders(text: Column, placeholders: Collection[str]) -> Column:
    """Replace values that exactly match a placeholder with null."""
    return F.when(~text.isin(*placeholders), text)


def fill_blank(text: Column, default: str, condition: Column) -> Column:
    """Replace null, empty or all-space text with ``default`` in rows that match ``condition``."""
    is_blank = text.isNull() | (F.trim(text) == "")
    return F.when(condition & is_blank, default).otherwise(text)


def map_values(key: Column, mapping: Mapping) -> Column:
    """Look up the key in ``mapping``, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    map_args = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*map_args), key)


def recode(value: Column, replacements: Mapping) -> Column:
    """Replace the values found in ``replacements`` and leave the others unchanged."""
    return F.coalesce(map_values(value, replacements), value)


def impute_from_related(
    value: Column, missing: Any, evidence: Column, implied: Mapping
) -> Column:
    """Impute values equal to the ``missing`` sentinel by looking up ``evidence`` in ``implied``.

    The sentinel is kept if the lookup finds no match.
    """
    return F.coalesce(F.when(value == missing, map_values(evidence, implied)), value)


def to_binary_flag(value: Column, ones: Collection, zeros: Collection) -> Column:
    """Map values in ``ones`` to 1, values in ``zeros`` to 0, and all others to null."""
    return map_values(value, {**dict.fromkeys(ones, 1), **dict.fromkeys(zeros, 0)})


def one_hot(value: Column, vocabulary: Mapping[str, Any]) -> dict[str, Column]:
    """One-hot encode against a fixed vocabulary, so the schema never depends on the data."""
    return {
        name: value.eqNullSafe(level).cast("int") for name, level in vocabulary.items()
    }


def cyclic_encode(value: Column, period: int, prefix: str) -> dict[str, Column]:
    """Encode a periodic value as ``<prefix>_sin`` and ``<prefix>_cos``, so that it wraps around."""
    angle = 2 * math.pi * value / period
    return {
        f"{prefix}_sin": round_half_even(F.sin(angle), _CYCLIC_DECIMALS),
        f"{prefix}_cos": round_half_even(F.cos(angle), _CYCLIC_DECIMALS),
    }


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
