"""Column expressions for normalizing and checking coupon codes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def normalize_code(raw_code: Column | str = "coupon_code") -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(raw_code), ascii_lowercase, ascii_uppercase).alias("code")


def has_code(raw_code: Column | str = "coupon_code") -> Column:
    return trim(raw_code) != ""
