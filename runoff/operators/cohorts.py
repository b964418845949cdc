"""Cohort selection and outlier trimming.

A cohort is the payments of a class whose loss year lies in a range.  Ranges are
written as date comparisons on ``loss_date`` so that Parquet row groups are skipped
(a filter on ``year(loss_date)`` does not reach the scan).

The outlier fence of a group is ``[q15 - 1.5 w, q85 + 1.5 w]`` with ``w = q85 - q15``,
the 15th and 85th percentiles of its non-NULL amounts; removal keeps the amounts
inside the fence, ends included, and drops NULL amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys, small_side
from runoff.functions.quantiles import exact_percentiles

# Largest control table (for example reserving runs) joined by broadcast.
BROADCAST_ROWS = 100_000


def _year_start(year: F.Column) -> F.Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def select_cohort(
    df: DataFrame,
    classes: Sequence[str],
    first_year: int,
    last_year: int | None = None,
    class_col: str = "statutory_class",
) -> DataFrame:
    """Payments of the given classes with a loss year in ``[first_year, last_year]``.

    Paid dates are not limited; ``last_year=None`` sets only the lower bound.
    """
    cond = F.col(class_col).isin(list(classes)) & (F.col("loss_date") >= F.lit(f"{first_year:04d}-01-01").cast("date"))
    if last_year is not None:
        cond = cond & (F.col("loss_date") < F.lit(f"{last_year + 1:04d}-01-01").cast("date"))
    return df.where(cond)


def select_from(df: DataFrame, first_year: int, last_year: int | None = None) -> DataFrame:
    """Payments of every class with a loss year from ``first_year`` (to ``last_year``)."""
    cond = F.col("loss_date") >= F.lit(f"{first_year:04d}-01-01").cast("date")
    if last_year is not None:
        cond = cond & (F.col("loss_date") < F.lit(f"{last_year + 1:04d}-01-01").cast("date"))
    return df.where(cond)


def select_runs_cohort(payments: DataFrame, runs: DataFrame, class_col: str = "statutory_class") -> DataFrame:
    """One row per pair of a run and a payment of its class and loss-year range.

    ``runs`` has ``run_id, statutory_class, first_loss_year, last_loss_year``.  Classes
    match exactly; a NULL class matches nothing.  The runs table is a small control
    table: it is broadcast when it has at most ``BROADCAST_ROWS`` rows, otherwise the
    join shuffles on the class.
    """
    r = runs.select(
        "run_id",
        F.col(class_col).alias("_run_class"),
        _year_start(F.col("first_loss_year")).alias("_from"),
        F.when(F.col("last_loss_year").isNotNull(), _year_start(F.col("last_loss_year") + 1)).alias("_until"),
    )
    if r.count() <= BROADCAST_ROWS:
        r = F.broadcast(r)
    p = payments.alias("p")
    cond = (
        (F.col(f"p.{class_col}") == F.col("_run_class"))
        & (F.col("p.loss_date") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("p.loss_date") < F.col("_until")))
    )
    return p.join(r, cond, "inner").select("run_id", *[F.col(f"p.{c}") for c in payments.columns])


def drop_missing_amounts(df: DataFrame, amount: str = "gross_paid") -> DataFrame:
    """Remove rows without an amount."""
    return df.where(F.col(amount).isNotNull())


def outlier_fences(
    df: DataFrame,
    by: str | Sequence[str] = "statutory_class",
    lo: float = 0.15,
    hi: float = 0.85,
    k: float = 1.5,
    accuracy: int | None = None,
) -> DataFrame:
    """Fence per group from its ``lo`` and ``hi`` percentiles widened by ``k`` times their gap.

    Exact percentiles by default; ``accuracy`` switches to ``percentile_approx``.
    Returns ``by, q15, q85, lower, upper`` for groups with at least one amount.
    """
    by = as_list(by)
    amounts = df.where(F.col("gross_paid").isNotNull())
    if accuracy:
        q = amounts.groupBy(*by).agg(
            F.percentile_approx(F.col("gross_paid").cast("double"), F.array(F.lit(lo), F.lit(hi)), accuracy).alias("_q")
        ).select(*by, F.col("_q")[0].alias("q15"), F.col("_q")[1].alias("q85"))
    else:
        q = exact_percentiles(amounts, by, "gross_paid", {"q15": lo, "q85": hi}).drop("n")
    width = F.col("q85") - F.col("q15")
    return q.select(*by, "q15", "q85", (F.col("q15") - k * width).alias("lower"), (F.col("q85") + k * width).alias("upper"))


def remove_outliers(
    df: DataFrame, fences: DataFrame, by: str | Sequence[str] = "statutory_class"
) -> DataFrame:
    """Payments whose amount lies inside their group's fence, ends included.

    The fences have one row per group; they are broadcast if their counted rows allow.
    """
    by = as_list(by)
    x = join_keys(df, small_side(fences.select(*by, F.col("lower").alias("_lower"), F.col("upper").alias("_upper"))), by)
    keep = F.col("gross_paid").cast("double").between(F.col("_lower"), F.col("_upper"))
    return x.where(F.col("gross_paid").isNotNull() & keep).select(*df.columns)


def trim_cohort(df: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Drop NULL amounts and payments outside the group's outlier fence."""
    by = as_list(by)
    return remove_outliers(df, outlier_fences(df, by), by)
