"""Jobs over uploaded payment lines (the ``payment_uploads`` table).

Each row of ``payment_uploads`` is one data line of an uploaded file, with the
file's own headers and every value as text.  These jobs parse the lines like the
upload readers do and carry on to triangles, insights and margins in one plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from runoff.operators import cohorts, insights, margins, triangles
from runoff.plans.reserving import margin_job, risk_margin_report
from runoff.session import work_dir
from runoff.sources import payments as src
from runoff.sources.sinks import write_risk_margin, write_table
from runoff.sources.tables import PAYMENT_UPLOADS, read_table

BY = ["statutory_class"]


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploaded lines, as text."""
    return read_table(spark, tables_dir, PAYMENT_UPLOADS)


def staged(spark: SparkSession, tables_dir: str, strict_dates: bool = False) -> DataFrame:
    """Parse the uploaded lines once and continue from the written conformed table.

    Date parsing is a large expression; reading the written table keeps later
    filters and aggregates from re-evaluating it for every use of a date.
    """
    conformed = src.conform(uploads(spark, tables_dir), strict_dates=strict_dates)
    return src.write_conformed(conformed, work_dir(spark, "conformed-upload"))


def load_payments_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Conformed payments from the uploaded lines, parsed leniently, every line kept.

    The table is written (replacing the previous upload), the audit counts are
    logged as a warning, and the written table is returned.
    """
    lines = uploads(spark, tables_dir)
    src.require_known_files(lines)
    conformed = src.conform(lines)
    written = src.write_conformed(conformed, out_path or work_dir(spark, "payments"))
    src.warn_audit(written)
    return written


def load_payments_strict(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Conformed payments accepting only ``d/m/yyyy`` dates; other dates become NULL."""
    lines = uploads(spark, tables_dir)
    src.require_known_files(lines)
    conformed = src.conform(lines, strict_dates=True)
    return src.write_conformed(conformed, out_path or work_dir(spark, "payments-strict"))


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both date columns parsed from mixed layouts; failures are NULL."""
    return src.clean_dates(uploads(spark, tables_dir))


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount text parsed leniently and strictly."""
    return src.clean_amounts(uploads(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of unparsed dates and amounts, negative lags and missing classes."""
    return src.ingest_audit(src.conform(uploads(spark, tables_dir)))


def upload_to_cumulative_triangle(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw lines to yearly cumulative triangles per class, written partitioned by class."""
    parsed = staged(spark, tables_dir)
    tri = triangles.payments_triangle(parsed, "year", BY, valuation="all")
    out = triangles.cumulative_triangle(tri, BY)
    path = write_table(out, out_path or work_dir(spark, "upload-triangle"), BY)
    # The schema keeps Spark from reading class names in folder names as numbers.
    written = spark.read.schema(out.schema).parquet(path)
    return written.select(*BY, "origin_idx", "origin", "dev", "is_past", "cumulative")


def upload_payment_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insights page from raw lines: counts, totals, statistics in millions, days to pay."""
    parsed = staged(spark, tables_dir)
    src.warn_audit(parsed)
    return insights.class_profile(parsed, BY)


def flat_margin_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_date: _dt.date | None = None
) -> DataFrame:
    """Strict upload, loss years 2017 to 2024, no trimming, bootstrap mean IBNR with a 25% load.

    The cumulative development curves of the same cohort are written beside the report.
    """
    out_dir = out_dir or work_dir(spark, "flat-margin-report")
    run_date = run_date or _dt.date.today()
    parsed = staged(spark, tables_dir, strict_dates=True)
    cohort = cohorts.select_from(parsed, 2017, 2024)
    job = margin_job(cohort, BY)
    flat = margins.flat_risk_margin(job["summary"], BY)
    write_table(triangles.development_curves(job["triangle"], BY), f"{out_dir}/development_curves_{run_date.isoformat()}", BY)
    write_risk_margin(flat, out_dir, run_date, BY)
    return flat


def strict_upload_risk_margin(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_date: _dt.date | None = None
) -> DataFrame:
    """Strict upload, loss years from 2017, outliers removed, both risk margins per class."""
    parsed = staged(spark, tables_dir, strict_dates=True)
    cohort = cohorts.select_from(parsed, 2017)
    return risk_margin_report(
        cohort, BY, out_dir or work_dir(spark, "strict-risk-margin"), run_date or _dt.date.today()
    )
