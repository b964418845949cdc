"""Development triangles.

A triangle is kept long: one row per segment, origin and development period, with
``is_past`` telling the observed upper-left part from the future.  Wide layouts are
only made for export (:func:`triangle_wide`).

Two grids are offered:

* the *calendar* grid (default): per segment, every origin from its first to its last
  and every development period from 0 to ``valuation_idx - first origin``.  A cell is
  past when ``origin_idx + dev <= valuation_idx``.  Past cells without payments are
  gaps (NULL increment, 0 in the running total); future cells are NULL.
* the *observed* grid: only the origins and development periods seen in the segment,
  so non-adjacent periods become neighbours.  Gaps inside the upper-left triangle
  (by position) count as 0 and the first gap outside it turns the rest of the row NULL.

Cells are aggregated with a partial (map-side) and a final sum, so a hot segment
costs no more than a cold one; everything after that works on cells, whose number is
bounded by the calendar span, not by the number of payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys
from runoff.functions.periods import development, index_label, period_index, period_label
from runoff.session import materialize

MONEY = "decimal(38,2)"


def with_periods(df: DataFrame, grain: str, loss: str = "loss_date", paid: str = "paid_date") -> DataFrame:
    """Tag every payment with ``origin_idx``, ``origin`` and ``dev`` of ``grain``.

    Rows pass unchanged, repeats included.  Origin columns are NULL without a loss
    date; ``dev`` is NULL when either date is missing and negative when the payment
    predates the loss.
    """
    return df.withColumns(
        {
            "origin_idx": period_index(F.col(loss), grain).cast("int"),
            "origin": period_label(F.col(loss), grain),
            "dev": development(F.col(loss), F.col(paid), grain).cast("int"),
        }
    )


def triangle_cells(
    df: DataFrame,
    grain: str,
    by: str | Sequence[str] = "statutory_class",
    amount: str = "gross_paid",
    loss: str = "loss_date",
    paid: str = "paid_date",
) -> DataFrame:
    """Sum of payments per segment, origin and development period.

    Only rows with both dates take part; negative development is kept (the calendar
    grid leaves it out).  A NULL amount counts as 0, so a cell of only NULL amounts
    is 0 rather than missing.  ``paid_idx`` is the latest paid period in the cell and
    lets callers derive a valuation period without rescanning the payments.
    """
    by = as_list(by)
    dated = df.where(F.col(loss).isNotNull() & F.col(paid).isNotNull())
    return (
        dated.select(
            *by,
            period_index(F.col(loss), grain).cast("int").alias("origin_idx"),
            development(F.col(loss), F.col(paid), grain).cast("int").alias("dev"),
            period_index(F.col(paid), grain).cast("int").alias("paid_idx"),
            F.coalesce(F.col(amount), F.lit(0)).alias("_amount"),
        )
        .groupBy(*by, "origin_idx", "dev")
        .agg(
            F.sum("_amount").cast(MONEY).alias("incremental"),
            F.count(F.lit(1)).alias("payments"),
            F.max("paid_idx").alias("paid_idx"),
        )
    )


def along_origin(by: str | Sequence[str]) -> WindowSpec:
    """An origin's cells up to the current one, for running totals."""
    return Window.partitionBy(*as_list(by), "origin_idx").orderBy("dev").rowsBetween(Window.unboundedPreceding, 0)


def with_valuation(cells: DataFrame, by: str | Sequence[str], valuation: str | int | Column = "all") -> DataFrame:
    """Attach ``valuation_idx`` to cells.

    ``valuation`` is ``"all"`` (latest paid period over every cell, all segments),
    ``"segment"`` (latest paid period of the segment among cells with ``dev >= 0``),
    an integer period index, or a Column.
    """
    by = as_list(by)
    if isinstance(valuation, Column):
        return cells.withColumn("valuation_idx", valuation.cast("int"))
    if isinstance(valuation, int):
        return cells.withColumn("valuation_idx", F.lit(valuation))
    if valuation == "all":
        latest = cells.agg(F.max("paid_idx")).scalar()
        return cells.withColumn("valuation_idx", latest.cast("int"))
    if valuation == "segment":
        w = Window.partitionBy(*by)
        v = F.max(F.when(F.col("dev") >= 0, F.col("paid_idx"))).over(w)
        return cells.withColumn("valuation_idx", v.cast("int"))
    raise ValueError(f"unknown valuation {valuation!r}")


def calendar_triangle(cells: DataFrame, by: str | Sequence[str], grain: str = "year") -> DataFrame:
    """Put cells with a ``valuation_idx`` on the calendar grid and cumulate them.

    Returns ``by, origin_idx, origin, dev, is_past, incremental, cumulative,
    valuation_idx``.  ``incremental`` is NULL for gaps and future cells;
    ``cumulative`` treats gaps as 0 and is NULL in the future.
    """
    by = as_list(by)
    past = cells.where((F.col("dev") >= 0) & (F.col("origin_idx") + F.col("dev") <= F.col("valuation_idx")))
    segments = (
        cells.where(F.col("dev") >= 0)
        .groupBy(*by)
        .agg(
            F.min("origin_idx").alias("first_origin"),
            F.max("origin_idx").alias("last_origin"),
            F.max("valuation_idx").alias("valuation_idx"),
        )
        .where(F.col("valuation_idx") >= F.col("first_origin"))
    )
    grid = segments.select(
        *by,
        "valuation_idx",
        "first_origin",
        F.explode(F.sequence("first_origin", "last_origin")).alias("origin_idx"),
    ).select(
        *by,
        "valuation_idx",
        "origin_idx",
        F.explode(F.sequence(F.lit(0), F.col("valuation_idx") - F.col("first_origin"))).alias("dev"),
    )
    filled = join_keys(grid, past.select(*by, "origin_idx", "dev", "incremental"), [*by, "origin_idx", "dev"], "left")
    is_past = F.col("origin_idx") + F.col("dev") <= F.col("valuation_idx")
    running = F.sum(F.coalesce(F.col("incremental"), F.lit(0))).over(along_origin(by))
    return filled.select(
        *by,
        "origin_idx",
        index_label(F.col("origin_idx"), grain).alias("origin"),
        "dev",
        is_past.alias("is_past"),
        F.when(is_past, F.col("incremental")).cast(MONEY).alias("incremental"),
        F.when(is_past, running).cast(MONEY).alias("cumulative"),
        "valuation_idx",
    )


def period_earlier(tri: DataFrame) -> DataFrame:
    """Past cells of a calendar triangle as they stood one period before its valuation.

    Segments whose oldest origin is their valuation period had none then.
    """
    older = tri.where(F.col("origin_idx") + F.col("dev") < F.col("valuation_idx"))
    return older.withColumn("valuation_idx", F.col("valuation_idx") - 1)


def payments_triangle(
    df: DataFrame,
    grain: str = "year",
    by: str | Sequence[str] = "statutory_class",
    valuation: str | int | Column = "all",
    amount: str = "gross_paid",
) -> DataFrame:
    """Calendar-grid triangle of a payments table (cells, valuation, grid, cumulation)."""
    by = as_list(by)
    # The valuation period, the grid and the cells below all read this small copy.
    cells = materialize(triangle_cells(df, grain, by, amount=amount))
    return calendar_triangle(with_valuation(cells, by, valuation), by, grain)


def incremental_triangle(tri: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Public columns of the incremental triangle."""
    by = as_list(by)
    return tri.select(*by, "origin_idx", "origin", "dev", "is_past", "incremental")


def cumulative_triangle(tri: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Public columns of the cumulative triangle."""
    by = as_list(by)
    return tri.select(*by, "origin_idx", "origin", "dev", "is_past", "cumulative")


def development_curves(tri: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Cumulative paid against development for every origin: the triangle plot as a table."""
    by = as_list(by)
    return tri.where(F.col("is_past")).select(*by, "origin_idx", "origin", "dev", "cumulative")


def observed_triangle(cells: DataFrame, by: str | Sequence[str], grain: str = "year") -> DataFrame:
    """Triangle on the grid of periods seen in each segment.

    Axes are the distinct origins and development periods of the segment's cells
    (negative development included).  Returns ``by, origin_idx, origin, dev,
    incremental, cumulative``: ``incremental`` is NULL without payments; along each
    origin, numbered ``r`` among the origins, a gap at dev number ``c`` adds 0 while
    ``r + c <= C + 1`` (``C`` devs on the axis) and otherwise makes this and every
    later cell of the origin NULL.
    """
    by = as_list(by)
    axes = cells.groupBy(*by).agg(
        F.sort_array(F.collect_set("origin_idx")).alias("origins"),
        F.sort_array(F.collect_set("dev")).alias("devs"),
    )
    grid = axes.select(*by, F.posexplode("origins").alias("r0", "origin_idx"), "devs").select(
        *by, "r0", "origin_idx", F.size("devs").alias("n_devs"), F.posexplode("devs").alias("c0", "dev")
    )
    filled = join_keys(grid, cells.select(*by, "origin_idx", "dev", "incremental"), [*by, "origin_idx", "dev"], "left")
    w = Window.partitionBy(*by, "origin_idx").orderBy("dev").rowsBetween(Window.unboundedPreceding, 0)
    broken = F.col("incremental").isNull() & (F.col("r0") + F.col("c0") + 2 > F.col("n_devs") + 1)
    dead = F.max(broken.cast("int")).over(w) > 0
    running = F.sum(F.coalesce(F.col("incremental"), F.lit(0))).over(w)
    return filled.select(
        *by,
        "origin_idx",
        index_label(F.col("origin_idx"), grain).alias("origin"),
        "dev",
        F.col("incremental").cast(MONEY).alias("incremental"),
        F.when(~dead, running).cast(MONEY).alias("cumulative"),
    )


def triangle_wide(tri: DataFrame, value: str = "cumulative", by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """One row per segment and origin, one column per development period.

    The largest development period is read first (one scalar) so that the pivot
    needs no extra pass to find its columns.
    """
    by = as_list(by)
    max_dev = tri.agg(F.max("dev")).first()[0]
    devs = list(range(0, (max_dev if max_dev is not None else -1) + 1))
    return tri.groupBy(*by, "origin_idx", "origin").pivot("dev", devs).agg(F.first(value)).orderBy(*by, "origin_idx")
