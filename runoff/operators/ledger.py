"""Cleaning of a payments ledger as keyed: repeated postings, unusable payments, class spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.functions.classes import merged_class


def distinct_payments(df: DataFrame, posted: str = "recorded_at") -> DataFrame:
    """One row per payment, however often it was posted.

    Rows that are equal in every column but ``posted`` are one payment (NULL equals NULL).
    It keeps its first posting time and gets ``last_posted`` and ``repeats``, the number of
    further postings.  Repeats are counted before the shuffle, so a payment that was
    posted a million times costs no more than another.
    """
    columns = [c for c in df.columns if c != posted]
    return df.groupBy(*columns).agg(
        F.min(posted).alias(posted), F.max(posted).alias("last_posted"), (F.count(F.lit(1)) - 1).alias("repeats")
    )


def clean_ledger(df: DataFrame, posted: str = "recorded_at") -> DataFrame:
    """Distinct payments with ``reason``, why a payment can't be used, and one spelling per class.

    ``statutory_class`` becomes the merged class and ``spelling`` keeps the text as stored.
    ``reason`` is NULL for usable payments.
    """
    reason = (
        F.when(F.col("loss_date").isNull(), "no loss date")
        .when(F.col("paid_date").isNull(), "no paid date")
        .when(F.col("gross_paid").isNull(), "no amount")
        .when(F.col("paid_date") < F.col("loss_date"), "paid before the loss")
    )
    payments = distinct_payments(df, posted)
    return payments.withColumns({"spelling": F.col("statutory_class"), "statutory_class": merged_class("statutory_class"), "reason": reason})


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """``statutory_class, spellings, payments, repeats, set_aside, total_paid`` of a cleaned ledger.

    The three counts add up to the rows of the ledger as keyed.
    """
    usable = F.col("reason").isNull()
    per_spelling = ledger.groupBy("statutory_class", "spelling").agg(
        F.count_if(usable).alias("payments"),
        F.sum("repeats").alias("repeats"),
        F.count_if(~usable).alias("set_aside"),
        F.sum(F.when(usable, F.col("gross_paid"))).alias("total_paid"),
    )
    return per_spelling.groupBy("statutory_class").agg(
        F.count("spelling").alias("spellings"),
        *[F.sum(c).alias(c) for c in ("payments", "repeats", "set_aside")],
        F.coalesce(F.sum("total_paid"), F.lit(0)).cast("decimal(38,2)").alias("total_paid"),
    )
