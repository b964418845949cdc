"""Incremental jobs over payment files as they are posted.

Payments land as Parquet files in a folder.  Structured Streaming reads them in
batches (``maxFilesPerTrigger``), keeps running aggregates in its state store and,
after every batch, appends the aggregates that changed to a result table.  Nothing is dropped for lateness
(there is no watermark): a payment posted a year after it was made still lands in
its cell.  The state is keyed by cell, by posting day or is a single row, so it grows
with the calendar, not with the number of payments.

The checkpoint folder records which files each batch read and the state after it,
so a stopped job resumes where it left off without losing or double-counting rows.
Results are appended per batch (only the rows a batch changed) and never rewritten;
:func:`read_current` reads the latest value of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.functions.keys import as_list
from runoff.functions.periods import development, period_index

PAYMENT_SCHEMA = (
    "claim_no string, loss_date date, paid_date date, gross_paid decimal(18,2), statutory_class string, "
    "branch string, remarks string, recorded_at timestamp"
)


def payment_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of payment rows from Parquet files landing in ``source_dir``."""
    return spark.readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def triangle_cells(stream: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Running yearly cell totals and payment counts (negative development kept)."""
    by = as_list(by)
    loss, paid = F.col("loss_date"), F.col("paid_date")
    dated = stream.where(loss.isNotNull() & paid.isNotNull())
    return dated.groupBy(
        *by,
        period_index(loss, "year").cast("int").alias("origin_idx"),
        development(loss, paid, "year").cast("int").alias("dev"),
    ).agg(
        F.sum(F.coalesce(F.col("gross_paid"), F.lit(0))).cast("decimal(38,2)").alias("paid"),
        F.count(F.lit(1)).alias("payments"),
    )


def portfolio_kpis(stream: DataFrame) -> DataFrame:
    """Running total paid, average days to pay and number of payments."""
    return stream.agg(
        F.coalesce(F.sum("gross_paid"), F.lit(0)).cast("decimal(38,2)").alias("total_gross_paid"),
        F.avg(F.datediff("paid_date", "loss_date")).cast("double").alias("avg_days_to_pay"),
        F.count(F.lit(1)).alias("total_claims"),
    )


def posted_on(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def ingest_audit(stream: DataFrame) -> DataFrame:
    """Running data-quality counts per UTC posting day."""
    both = F.col("loss_date").isNotNull() & F.col("paid_date").isNotNull()
    return stream.groupBy(posted_on(F.col("recorded_at")).alias("posted_on")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loss_date").isNull()).alias("null_loss_date"),
        F.count_if(F.col("paid_date").isNull()).alias("null_paid_date"),
        F.count_if(F.col("gross_paid").isNull()).alias("null_gross_paid"),
        F.count_if(F.col("statutory_class").isNull()).alias("null_class"),
        F.count_if(both & (F.col("paid_date") < F.col("loss_date"))).alias("negative_lag"),
    )


def keep_current(aggregate: DataFrame, table_path: str, checkpoint: str, until_caught_up: bool = True):
    """Run ``aggregate`` and append the rows each batch changed to ``table_path``.

    Every batch appends its updated rows tagged with the batch id; nothing is ever
    deleted or overwritten, and a batch replayed after a failure appends the same
    rows again, which :func:`read_current` collapses.  With ``until_caught_up`` the
    query processes every file present (in as many batches as ``maxFilesPerTrigger``
    asks for) and stops; otherwise it keeps running and the caller owns the returned
    ``StreamingQuery``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_current(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current result: for each key, its row from the latest batch that changed it."""
    rows = spark.read.parquet(table_path)
    keys = list(keys)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    latest = rows.withColumn("_latest", F.max("_batch").over(w)).where(F.col("_batch") == F.col("_latest"))
    latest = latest.drop("_batch", "_latest")
    return latest.dropDuplicates(keys) if keys else latest.limit(1)
