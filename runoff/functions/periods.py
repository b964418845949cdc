"""Origin and development periods of a payment.

Three grains are supported.  For each, ``origin_idx`` is an integer that orders and
joins periods (``year``, ``4*year + quarter - 1`` or ``12*year + month - 1``), and
``origin`` is its display label.

Development is counted differently per grain, on purpose:

* yearly: paid year minus loss year;
* quarterly: whole three-month steps of the calendar-month lag, rounded toward minus
  infinity (March to April is quarter 0, one month early is -1);
* monthly: the calendar-month lag, ignoring the day of the month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS_PER_YEAR = {"year": 1, "quarter": 4, "month": 12}
GRAINS = tuple(PERIODS_PER_YEAR)


def _check(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def period_index(date: Column, grain: str) -> Column:
    """Integer index of the period holding ``date``."""
    _check(grain)
    if grain == "year":
        return F.year(date)
    if grain == "quarter":
        return 4 * F.year(date) + F.quarter(date) - 1
    return 12 * F.year(date) + F.month(date) - 1


def period_label(date: Column, grain: str) -> Column:
    """Label of the period: ``2020``, ``2020-Q1`` or ``2020-03``."""
    _check(grain)
    if grain == "year":
        label = F.format_string("%04d", F.year(date))
    elif grain == "quarter":
        label = F.format_string("%04d-Q%d", F.year(date), F.quarter(date))
    else:
        label = F.date_format(date, "yyyy-MM")
    return F.when(date.isNotNull(), label)


def month_lag(loss: Column, paid: Column) -> Column:
    """Calendar months from the loss month to the paid month, days ignored."""
    return (12 * F.year(paid) + F.month(paid)) - (12 * F.year(loss) + F.month(loss))


def development(loss: Column, paid: Column, grain: str) -> Column:
    """Development period of a payment; NULL when either date is NULL."""
    _check(grain)
    if grain == "year":
        return F.year(paid) - F.year(loss)
    if grain == "quarter":
        return F.floor(month_lag(loss, paid) / F.lit(3)).cast("int")
    return month_lag(loss, paid)


def index_label(idx: Column, grain: str) -> Column:
    """Label of a period given its integer index (inverse of :func:`period_index`)."""
    _check(grain)
    if grain == "year":
        label = F.format_string("%04d", idx)
    elif grain == "quarter":
        label = F.format_string("%04d-Q%d", F.floor(idx / 4).cast("int"), F.pmod(idx, F.lit(4)) + 1)
    else:
        label = F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), F.pmod(idx, F.lit(12)) + 1)
    return F.when(idx.isNotNull(), label)
