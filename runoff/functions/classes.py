"""Spellings of a class of business."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merged_class(name: str | Column) -> Column:
    """One spelling for names that differ in case, apostrophes, hyphens or white space only."""
    plain = F.translate(F.lower(name), "’", "'")
    return F.btrim(F.regexp_replace(plain, r"[\s\p{Z}-]+", " "))
