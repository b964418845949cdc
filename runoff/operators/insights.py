"""Profile of a payments table: headline figures and per-class summaries.

Classes are compared exactly as stored (case, spaces and Unicode matter) and a NULL
class is a class of its own.  Totals are decimal sums, so they do not depend on
partitioning.  Rankings order the small per-class result, never the payments.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys
from runoff.functions.quantiles import exact_percentiles

MILLION = 1_000_000


def _days() -> F.Column:
    return F.datediff(F.col("paid_date"), F.col("loss_date"))


def portfolio_kpis(df: DataFrame) -> DataFrame:
    """Total paid, average days from loss to payment, and the number of payment rows.

    ``total_claims`` counts payments (rows), not distinct claim numbers.
    """
    return df.agg(
        F.coalesce(F.sum("gross_paid"), F.lit(0)).cast("decimal(38,2)").alias("total_gross_paid"),
        F.avg(_days()).cast("double").alias("avg_days_to_pay"),
        F.count(F.lit(1)).alias("total_claims"),
    )


def _rank(df: DataFrame, by: list[str], measure: str, descending: bool) -> DataFrame:
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    w = Window.orderBy(order, *[F.col(c).asc_nulls_last() for c in by])
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def count_by_class(df: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Rows per class (NULL amounts included), ranked from most to fewest."""
    by = as_list(by)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("claims"))
    return _rank(counts, by, "claims", descending=True)


def paid_by_class(df: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Total paid per class after dropping NULL amounts, ranked from smallest to largest."""
    by = as_list(by)
    totals = df.where(F.col("gross_paid").isNotNull()).groupBy(*by).agg(
        F.sum("gross_paid").cast("decimal(38,2)").alias("total_paid")
    )
    totals = totals.withColumn("total_paid_millions", F.col("total_paid").cast("double") / MILLION)
    return _rank(totals, by, "total_paid", descending=False)


def payment_summary(
    df: DataFrame,
    by: str | Sequence[str] = "statutory_class",
    scale: float | None = MILLION,
    digits: int | None = 2,
    accuracy: int | None = None,
) -> DataFrame:
    """Mean, median, minimum, maximum and 75th percentile of amounts per class.

    NULL amounts are dropped first.  With ``scale`` the statistics are divided by it
    and rounded half-even to ``digits``; columns are then ``mean_m, median_m, min_m,
    max_m, p75_m``.  Without, they are ``mean, median, minimum, maximum, p75`` in
    currency units.  Percentiles are exact (two bounded passes, see
    :mod:`runoff.functions.quantiles`) unless ``accuracy`` asks for
    ``percentile_approx``.
    """
    by = as_list(by)
    amounts = df.where(F.col("gross_paid").isNotNull())
    basic = {
        "mean": F.sum("gross_paid").cast("double") / F.count("gross_paid"),
        "minimum": F.min("gross_paid"),
        "maximum": F.max("gross_paid"),
    }
    if accuracy:
        x = amounts.groupBy(*by).agg(
            *[agg.alias(name) for name, agg in basic.items()],
            F.percentile_approx(F.col("gross_paid").cast("double"), F.array(F.lit(0.5), F.lit(0.75)), accuracy).alias("_q"),
        ).select(*by, *basic, F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p75"))
    else:
        x = exact_percentiles(amounts, by, "gross_paid", {"median": 0.5, "p75": 0.75}, extra=basic)
    if not scale:
        return x.select(
            *by,
            F.col("mean").cast("double").alias("mean"),
            F.col("median").cast("double").alias("median"),
            F.col("minimum").cast("decimal(18,2)").alias("minimum"),
            F.col("maximum").cast("decimal(18,2)").alias("maximum"),
            F.col("p75").cast("double").alias("p75"),
        )

    shift = round(math.log10(scale))

    def scaled(c: str) -> F.Column:
        # Round in currency units (exact for decimals), then move the point.
        v = F.bround(F.col(c), digits - shift) if digits is not None else F.col(c)
        return v.cast("double") / scale

    return x.select(
        *by,
        scaled("mean").alias("mean_m"),
        scaled("median").alias("median_m"),
        scaled("minimum").alias("min_m"),
        scaled("maximum").alias("max_m"),
        scaled("p75").alias("p75_m"),
    )


def in_millions(df: DataFrame, cols: Sequence[str], digits: int | None = None) -> DataFrame:
    """Divide measures by one million, rounding half-even to ``digits`` when given."""
    out = {}
    for c in cols:
        v = F.col(c).cast("double") / MILLION
        out[c] = F.bround(v, digits) if digits is not None else v
    return df.withColumns(out)


def format_report(df: DataFrame, digits: dict[str, int], suffix: dict[str, str] | None = None) -> DataFrame:
    """Render measures as text with thousands separators and fixed decimals.

    ``digits`` maps each column to its number of decimals; ``suffix`` optionally adds
    text after the number (such as ``" M"``).  NULL stays NULL.
    """
    suffix = suffix or {}
    return df.withColumns(
        {c: F.concat(F.format_number(F.col(c), d), F.lit(suffix.get(c, ""))) for c, d in digits.items()}
    )


def classes(df: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Distinct classes, exactly as stored; NULL once if any row lacks a class."""
    return df.select(*as_list(by)).distinct()


def loss_years(df: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Distinct loss years of each class with the class's first and last loss year."""
    by = as_list(by)
    years = df.where(F.col("loss_date").isNotNull()).select(*by, F.year("loss_date").alias("loss_year")).distinct()
    w = Window.partitionBy(*by)
    return years.select(
        *by,
        "loss_year",
        F.min("loss_year").over(w).alias("first_loss_year"),
        F.max("loss_year").over(w).alias("last_loss_year"),
    )


def insights_report_text(df: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """The per-class report as display text with thousands separators.

    Counts and totals to 0 places, the total in millions to 1 place with `` M``, and
    average days to 1 place; numbers round half-even.
    """
    by = as_list(by)
    x = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("gross_paid"), F.lit(0)).cast("decimal(38,2)").alias("paid"),
        F.avg(_days()).alias("avg_days"),
    )
    millions = F.bround("paid", -5) / F.lit(MILLION)
    return x.select(
        *by,
        F.format_number("claims", 0).alias("claims_text"),
        F.format_number("paid", 0).alias("paid_text"),
        F.concat(F.format_number(millions, 1), F.lit(" M")).alias("paid_millions_text"),
        F.format_number("avg_days", 1).alias("avg_days_text"),
    )


def class_profile(df: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Insights page in one table: counts, totals, statistics in millions and days to pay."""
    by = as_list(by)
    head = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("gross_paid"), F.lit(0)).cast("decimal(38,2)").alias("total_paid"),
        F.avg(_days()).cast("double").alias("avg_days_to_pay"),
    )
    stats = payment_summary(df, by)
    out = join_keys(head, stats, by, "left")
    return out.select(
        *by, "claims", "total_paid", "mean_m", "median_m", "min_m", "max_m", "p75_m", "avg_days_to_pay"
    )


def preview(df: DataFrame, order_by: Sequence[F.Column], n: int = 15, offset: int = 0) -> DataFrame:
    """A page of ``n`` rows in the given order, numbered from ``offset + 1``.

    Spark plans this as a per-partition top-k followed by a merge, so no partition
    is sorted in full.
    """
    page = df.orderBy(*order_by).limit(offset + n)
    w = Window.orderBy(*order_by)
    numbered = page.withColumn("position", F.row_number().over(w).cast("int"))
    return numbered.where(F.col("position") > offset).select("position", *df.columns)
