"""Loading uploaded payment files into the conformed payments table.

An upload holds five required columns, matched by exact, case-sensitive header:
``Claim_No``, ``Loss_Date``, ``Paid_Date``, ``Gross_Paid`` and ``Statutory_Class``.
``Remarks`` is kept when present.  Everything arrives as text and is parsed here:

* ``claim_no``: trimmed, leading zeros kept, empty is NULL;
* ``loss_date``, ``paid_date``: :func:`runoff.functions.dates.with_parsed_dates`
  (or the strict ``d/m/yyyy`` reader);
* ``gross_paid``: :func:`runoff.functions.amounts.parse_amount` (CSV) or the strict
  number reader (workbooks);
* ``statutory_class``: trimmed, case and inner spaces kept, empty or ``NA`` is NULL.

Rows that fail to parse are kept with NULLs and counted by :func:`ingest_audit`.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.amounts import parse_amount, parse_amount_strict
from runoff.functions.dates import parse_date_strict, with_parsed_dates

log = logging.getLogger(__name__)

REQUIRED = ("Claim_No", "Loss_Date", "Paid_Date", "Gross_Paid", "Statutory_Class")
CONFORMED = (
    "source_file", "line_no", "claim_no", "loss_date", "paid_date", "gross_paid", "statutory_class", "remarks",
)


def require_columns(columns: Sequence[str], required: Sequence[str] = REQUIRED) -> None:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def clean_class(text: F.Column) -> F.Column:
    """Class label as typed: trimmed, otherwise unchanged; empty or NA is NULL."""
    t = F.trim(text)
    return F.when(~t.isin("", "NA"), t)


def _dates(df: DataFrame, strict: bool, keep: Sequence[str]) -> DataFrame:
    """``df`` with ``loss_date`` and ``paid_date`` parsed from the upload's text."""
    mapping = {"loss_date": "Loss_Date", "paid_date": "Paid_Date"}
    if strict:
        return df.select(*keep, *[parse_date_strict(F.col(src)).alias(out) for out, src in mapping.items()])
    return with_parsed_dates(df, mapping, keep)


def conform(df: DataFrame, strict_dates: bool = False, strict_amounts: bool = False) -> DataFrame:
    """Parse an upload with the file's own headers into the conformed columns.

    ``source_file`` and ``line_no`` pass through when present (else NULL).
    """
    require_columns(df.columns)
    claim = F.trim(F.col("Claim_No"))

    def passthrough(name: str, kind: str) -> F.Column:
        return F.col(name).cast(kind) if name in df.columns else F.lit(None).cast(kind)

    if strict_amounts:
        amount = parse_amount_strict(F.col("Gross_Paid"), drop_commas=False)
    else:
        amount = parse_amount(F.col("Gross_Paid"))
    text = df.select(
        passthrough("source_file", "string").alias("source_file"),
        passthrough("line_no", "bigint").alias("line_no"),
        F.when(claim != "", claim).alias("claim_no"),
        "Loss_Date",
        "Paid_Date",
        amount.alias("gross_paid"),
        clean_class(F.col("Statutory_Class")).alias("statutory_class"),
        passthrough("Remarks", "string").alias("remarks"),
    )
    parsed = _dates(text, strict_dates, [c for c in text.columns if c not in ("Loss_Date", "Paid_Date")])
    return parsed.select(*CONFORMED)


def clean_dates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Both date columns of an upload parsed table-wide; failures become NULL."""
    return _dates(df.select("source_file", "line_no", "Loss_Date", "Paid_Date"), strict, ["source_file", "line_no"])


def clean_amounts(df: DataFrame) -> DataFrame:
    """Amounts parsed leniently and strictly, table-wide."""
    return df.select(
        "source_file",
        "line_no",
        parse_amount(F.col("Gross_Paid")).alias("gross_paid"),
        parse_amount_strict(F.col("Gross_Paid")).alias("gross_paid_strict"),
    )


def ingest_audit(conformed: DataFrame) -> DataFrame:
    """One row of counts of what the upload could not parse; no row is removed."""
    both = F.col("loss_date").isNotNull() & F.col("paid_date").isNotNull()
    return conformed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loss_date").isNull()).alias("null_loss_date"),
        F.count_if(F.col("paid_date").isNull()).alias("null_paid_date"),
        F.count_if(F.col("gross_paid").isNull()).alias("null_gross_paid"),
        F.count_if(both & (F.col("paid_date") < F.col("loss_date"))).alias("negative_lag"),
        F.count_if(F.col("statutory_class").isNull()).alias("null_class"),
    )


def warn_audit(conformed: DataFrame) -> dict:
    """Log the audit counts as a warning when anything failed to parse; return them."""
    row = ingest_audit(conformed).first().asDict()
    problems = {k: v for k, v in row.items() if k != "rows" and v}
    if problems:
        log.warning("upload of %d lines kept with unparsed values: %s", row["rows"], problems)
    return row


def files_by_header(spark: SparkSession, path: str | Sequence[str]) -> list[list[str]]:
    """The CSV files under ``path``, those with the same first line together."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # Ids grow along a block, so the smallest one of a file's first block is its first line.
    first = lines.where("start = 0").withColumn("place", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("files").collect()
    return [[unquote(file) for file in group["files"]] for group in groups]


def read_csv(spark: SparkSession, path: str | Sequence[str], strict_dates: bool = False, multi_line: bool = False) -> DataFrame:
    """Headed CSV files, each with its own column order, read as text and conformed.

    No schema is passed, so columns bind by header name; ids keep leading zeros.
    ``source_file`` is the file name; CSV line numbers are not known to Spark, so
    ``line_no`` is NULL.  Large files are read by several tasks, unless ``multi_line``
    says that quoted values may hold line breaks.
    """
    parts = []
    for files in files_by_header(spark, path):
        raw = spark.read.csv(files, header=True, escape='"', multiLine=multi_line, inferSchema=False)
        require_columns(raw.columns)
        parts.append(conform(raw.withColumn("source_file", F.col("_metadata.file_name")), strict_dates=strict_dates))
    if not parts:
        raise ValueError(f"{path}: no CSV file with a header found")
    return reduce(DataFrame.unionByName, parts)


def read_csv_strict(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headed CSV files accepting only ``d/m/yyyy`` dates; other dates become NULL."""
    return read_csv(spark, path, strict_dates=True)


def file_type(spark: SparkSession, path: str) -> str:
    """The extension of ``path``, or for a folder without one, the extension that all its files share."""
    named = re.search(r"\.([a-z]+)/*$", path.lower())
    if named:
        return named[1]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = sorted(row[0] for row in files.select(F.regexp_extract(F.lower("path"), r"\.([a-z]+)$", 1)).distinct().collect())
    if len(found) != 1:
        raise ValueError(f"{path}: expected files of one type, found {found}")
    return found[0]


def read_payments(spark: SparkSession, path: str, strict_dates: bool = False) -> DataFrame:
    """Conformed payments of a ``.csv``, ``.xlsx`` or ``.parquet`` file, or of a folder of such files.

    A Parquet table holds either the conformed columns or those of an upload.
    Legacy ``.xls`` and any other type are rejected with ``ValueError``.
    """
    kind = file_type(spark, path)
    if kind == "csv":
        return read_csv(spark, path, strict_dates)
    if kind == "xlsx":
        from runoff.sources.workbooks import read_workbooks

        return read_workbooks(spark, path, strict_dates)
    if kind == "parquet":
        table = spark.read.option("recursiveFileLookup", "true").parquet(path)
        if set(CONFORMED) <= set(table.columns):
            return table.select(*CONFORMED)
        require_columns(table.columns)
        return conform(table.withColumns({c: F.col(c).cast("string") for c in REQUIRED}), strict_dates)
    if kind == "xls":
        raise ValueError(f"{path}: legacy .xls workbooks are not supported; save the file as .xlsx")
    raise ValueError(f"{path}: unsupported file type; expected .csv, .xlsx or .parquet")


def require_known_files(lines: DataFrame) -> None:
    """Raise ``ValueError`` if lines come from a file that is no CSV, workbook or Parquet file."""
    other = lines.where(~F.lower("source_file").rlike(r"\.(csv|xlsx|parquet)$")).select("source_file").first()
    if other:
        raise ValueError(f"{other[0]}: unsupported file type; expected .csv, .xlsx or .parquet")


def write_conformed(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of the conformed table under ``path`` and read it back.

    Each load adds a folder ``upload=<time>-<id>``; the newest one is the current
    upload (see :func:`read_current_upload`) and earlier ones are never deleted.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{path.rstrip('/')}/upload={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return df.sparkSession.read.parquet(version)


def read_current_upload(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete upload written under ``path``, which may hold no rows."""
    context = spark.sparkContext
    finished = context._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/upload=*/_SUCCESS")
    found = finished.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(finished)
    if not found:
        raise ValueError(f"{path}: no conformed upload found")
    return spark.read.parquet(max(file.getPath().getParent().toString() for file in found))
