"""Row-level valuation extracts for actuaries.

Both extracts keep every payment (repeats and NULL amounts included) and drop the
class, so they are pure projections: no shuffle except the two scalar minima of the
monthly extract, computed once and broadcast by Spark as a scalar subquery.

* quarterly: ``acc_quarters`` such as ``Q1-2020`` (note the order, unlike the
  triangle label ``2020-Q1``), the amount, and ``dev_period = floor(months / 3)``;
* monthly: ``acc_months = 12 (year - Y) + month - M + 1`` with ``Y`` the smallest loss
  year and ``M`` the smallest loss month-of-year, taken separately, the amount, and
  ``dev_period = floor(days / 30.4375) + 1`` counted in days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.functions.periods import development

DAYS_PER_MONTH = 30.4375


def valuation_quarterly(df: DataFrame) -> DataFrame:
    """``acc_quarters, gross_paid, dev_period`` for every payment."""
    loss, paid = F.col("loss_date"), F.col("paid_date")
    label = F.when(loss.isNotNull(), F.format_string("Q%d-%04d", F.quarter(loss), F.year(loss)))
    return df.select(
        label.alias("acc_quarters"),
        "gross_paid",
        development(loss, paid, "quarter").alias("dev_period"),
    )


def valuation_monthly(df: DataFrame) -> DataFrame:
    """``acc_months, gross_paid, dev_period`` for every payment."""
    loss, paid = F.col("loss_date"), F.col("paid_date")
    minima = df.where(loss.isNotNull()).agg(
        F.struct(F.min(F.year("loss_date")).alias("y"), F.min(F.month("loss_date")).alias("m"))
    ).scalar()
    first_year, first_month = minima["y"], minima["m"]
    acc = 12 * (F.year(loss) - first_year) + F.month(loss) - first_month + 1
    dev = F.floor(F.datediff(paid, loss) / F.lit(DAYS_PER_MONTH)) + 1
    return df.select(acc.cast("int").alias("acc_months"), "gross_paid", dev.cast("int").alias("dev_period"))
