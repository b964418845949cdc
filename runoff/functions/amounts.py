"""Parsing of money typed into uploaded files.

Amounts are held as ``decimal(18,2)`` so that sums do not depend on partitioning.

* :func:`parse_amount` (lenient, for CSV text): trim, drop grouping commas, take the
  first signed decimal number (exponent allowed) anywhere in the text, round half-even
  to cents.  Surrounding text such as a currency code or ``/=`` is ignored and brackets
  do not negate.  No number gives NULL.
* :func:`parse_amount_strict` (for workbook cells and the strict check): the whole
  trimmed text, grouping commas removed, must be one signed decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
MONEY = "decimal(18,2)"


def _to_money(num: Column) -> Column:
    exact = num.try_cast("decimal(38,18)")
    return F.bround(exact, 2).try_cast(MONEY)


def parse_amount(text: Column) -> Column:
    """Lenient amount parsing; see the module docstring."""
    s = F.regexp_replace(F.trim(text), ",", "")
    num = F.regexp_extract(s, NUMBER, 0)
    return F.when(num != "", _to_money(num))


def parse_amount_strict(text: Column, drop_commas: bool = True) -> Column:
    """The whole trimmed text must be one signed decimal number, else NULL."""
    s = F.trim(text)
    if drop_commas:
        s = F.regexp_replace(s, ",", "")
    return F.when(s.rlike(f"^{NUMBER}$"), _to_money(s))
