"""Normalization of free text and profile fields into grouping labels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim, when

from cartwake.functions.columns import ColumnOrName, as_column

# Uppercase so that it cannot collide with a normalized (lowercase) label.
UNKNOWN = "UNKNOWN"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim leading and trailing spaces. Inner spaces and other whitespace are preserved."""
    return lower(trim(text))


def normalize_profile_field(text: ColumnOrName) -> Column:
    """Normalize a profile field, mapping null or empty results to ``UNKNOWN``."""
    return coalesce(nullif(normalize_text(text), lit("")), lit(UNKNOWN))


def age_band(age: ColumnOrName) -> Column:
    """Bucket ages 1 to 119 by decade, such as ``20``. Any other value maps to ``UNKNOWN``."""
    age = as_column(age)
    return when(age.between(1, 119), (age - age % 10).cast("string")).otherwise(UNKNOWN)
