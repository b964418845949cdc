"""Premium earned over the days of cover.

An entry's premium is spread evenly over its days of cover, first and last day included,
and cut at year ends.  An entry gives one row per calendar year it covers, never one per day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys

AMOUNT, FIRST, LAST = "gross_premium", "inception_date", "expiry_date"
MONEY = "decimal(38,2)"


def is_usable() -> Column:
    """Whether an entry has a premium and a cover that doesn't end before it starts."""
    return F.coalesce(F.col(AMOUNT).isNotNull() & (F.col(FIRST) <= F.col(LAST)), F.lit(False))


def earned_between(start: Column, end: Column) -> Column:
    """The part of an entry's premium that belongs to its days from ``start`` to ``end``."""
    days = F.datediff(F.least(F.col(LAST), end), F.greatest(F.col(FIRST), start)) + 1
    cover = F.datediff(F.col(LAST), F.col(FIRST)) + 1
    return F.col(AMOUNT).cast("double") * F.greatest(days, F.lit(0)) / cover


def earned_premium(register: DataFrame, by: str | Sequence[str] = "statutory_class", last_year: int | None = None) -> DataFrame:
    """Written and earned premium per segment and calendar year, up to ``last_year``.

    Returns ``by, year, written_premium, earned_premium`` for the years in which a usable
    entry has a day of cover; premium is written in the year in which its cover starts.
    """
    by = as_list(by)
    last = F.year(LAST) if last_year is None else F.least(F.year(LAST), F.lit(last_year))
    usable = register.where(is_usable() & (F.year(FIRST) <= last)).select(*by, AMOUNT, FIRST, LAST)
    years = usable.withColumn("year", F.explode(F.sequence(F.year(FIRST), last)))
    part = earned_between(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))
    return years.groupBy(*by, "year").agg(
        F.sum(F.when(F.year(FIRST) == F.col("year"), F.col(AMOUNT)).otherwise(0)).cast(MONEY).alias("written_premium"),
        F.sum(part).alias("earned_premium"),
    )


def unearned_premium(register: DataFrame, as_at: _dt.date, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Premium written up to ``as_at``, split into the parts for days up to and after that date.

    Returns ``by, written, earned, unearned, unusable``, one row per segment of the register;
    ``unusable`` counts the entries left out.
    """
    by = as_list(by)
    date = F.lit(as_at)
    counts = is_usable() & (F.col(FIRST) <= date)
    unearned = F.when(counts, earned_between(F.date_add(date, 1), F.col(LAST)))
    sums = register.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(counts, F.col(AMOUNT))), F.lit(0)).cast(MONEY).alias("written"),
        F.coalesce(F.sum(unearned), F.lit(0.0)).alias("unearned"),
        F.count_if(~is_usable()).alias("unusable"),
    )
    return sums.select(*by, "written", (F.col("written").cast("double") - F.col("unearned")).alias("earned"), "unearned", "unusable")


def exposure_reserves(ladder: DataFrame, premium: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Reserves from premium and claims together, by Bornhuetter and Ferguson (1972).

    ``ladder`` is a chain ladder on years, ``premium`` has ``by, year, earned_premium``.  The
    expected loss ratio of a segment is what it has paid, divided by the premium that the paid
    share of each year stands for.  Returns ``by, year, earned_premium, latest,
    expected_loss_ratio, ibnr, ibnr_chain_ladder``; ``ibnr`` is NULL in years without premium
    or with a factor to ultimate that is not positive.
    """
    by = as_list(by)
    x = join_keys(ladder.withColumnRenamed("origin_idx", "year"), premium.select(*by, "year", "earned_premium"), [*by, "year"], "left")
    usable = (F.col("earned_premium") >= 0.01) & (F.col("cdf") > 0)
    segment = Window.partitionBy(*by)
    exposed = F.sum(F.when(usable, F.col("earned_premium") / F.col("cdf"))).over(segment)
    ratio = F.sum(F.when(usable, F.col("latest"))).over(segment) / exposed
    x = x.withColumn("expected_loss_ratio", ratio)
    unpaid = F.col("earned_premium") * F.col("expected_loss_ratio") * (1 - 1 / F.when(F.col("cdf") > 0, F.col("cdf")))
    return x.select(*by, "year", "earned_premium", "latest", "expected_loss_ratio", F.when(usable, unpaid).alias("ibnr"), F.col("ibnr").alias("ibnr_chain_ladder"))
