"""Writers of extracts and reports.

All writers are plain distributed DataFrame writes: row-level extracts stay
partitioned, and per-segment reports are split into one folder per segment with
``partitionBy`` instead of a driver loop over segments.  Missing values are written
as ``NA`` and no row numbers are added.  Writers never delete: a target that
already exists is an error, so reports are written to new (for example dated)
folders.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from runoff.functions.keys import as_list
from runoff.operators.triangles import triangle_wide


def _stamp(run_date: _dt.date | str) -> str:
    return run_date.isoformat() if isinstance(run_date, _dt.date) else str(run_date)


def write_valuation(extract: DataFrame, out_dir: str, grain: str) -> str:
    """Headed CSV folder ``valuation_data_quarterly`` or ``valuation_data_monthly``."""
    names = {"quarter": "valuation_data_quarterly", "month": "valuation_data_monthly"}
    if grain not in names:
        raise ValueError("grain must be 'quarter' or 'month'")
    path = f"{out_dir.rstrip('/')}/{names[grain]}"
    extract.write.mode("errorifexists").csv(path, header=True, nullValue="NA")
    return path


def write_triangle(
    tri: DataFrame,
    out_dir: str,
    value: str,
    run_date: _dt.date | str,
    by: str | Sequence[str] = "statutory_class",
) -> str:
    """Dated wide CSV of a triangle: origin, then one column per development period.

    ``value`` is ``"cumulative"`` or ``"incremental"``; one folder per segment.
    """
    by = as_list(by)
    wide = triangle_wide(tri, value, by).drop("origin_idx")
    path = f"{out_dir.rstrip('/')}/{value}_triangle_{_stamp(run_date)}"
    wide.write.mode("errorifexists").partitionBy(*by).csv(path, header=True, nullValue="NA")
    return path


def write_risk_margin(
    margins: DataFrame, out_dir: str, run_date: _dt.date | str, by: str | Sequence[str] = "statutory_class"
) -> str:
    """Dated CSV of the unformatted description and value rows, one folder per segment."""
    by = as_list(by)
    path = f"{out_dir.rstrip('/')}/risk_margin_{_stamp(run_date)}"
    margins.write.mode("errorifexists").partitionBy(*by).csv(path, header=True, nullValue="NA")
    return path


def write_table(df: DataFrame, path: str, by: str | Sequence[str] | None = None) -> str:
    """Parquet table at a new path, optionally partitioned by segment."""
    writer = df.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(*as_list(by))
    writer.parquet(path)
    return path
