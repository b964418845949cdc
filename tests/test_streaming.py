"""Streaming jobs resume from their checkpoint and end equal to the batch result."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from runoff.operators import insights, triangles
from runoff.streaming import payments as stream

SCHEMA = stream.PAYMENT_SCHEMA
KEYS = ["statutory_class", "origin_idx", "dev"]


def _batch(i):
    # Made-up payments; the last ones are posted long after payment, one repeats.
    base = dt.datetime(2024, 1, 1 + i, 10, 0, 0)
    rows = [
        ("C1", dt.date(2020, 3, 1), dt.date(2021, 5, 1), Decimal("100.00"), "Motor", "B1", None, base),
        ("C2", dt.date(2021, 3, 1), dt.date(2021, 4, 1), None, "Motor", "B1", None, base),
        ("C3", dt.date(2021, 3, 1), dt.date(2020, 4, 1), Decimal("-5.00"), None, "B2", "note", base),
        ("C4", None, dt.date(2022, 4, 1), Decimal("7.50"), "Fire", "B2", None, base),
        ("C1", dt.date(2020, 3, 1), dt.date(2021, 5, 1), Decimal("100.00"), "Motor", "B1", None,
         base + dt.timedelta(days=400)),
    ]
    return rows


def _land(spark, folder, i):
    spark.createDataFrame(_batch(i), SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_cells_resume_without_loss_or_double_count(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "cells"), str(tmp_path / "ckpt")
    for i in range(2):
        _land(spark, landing, i)
    stream.keep_current(stream.triangle_cells(stream.payment_stream(spark, landing, 1)), table, ckpt)
    first = stream.read_current(spark, table, KEYS).agg(F.sum("payments")).first()[0]
    assert first == 8
    _land(spark, landing, 2)
    stream.keep_current(stream.triangle_cells(stream.payment_stream(spark, landing, 1)), table, ckpt)

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    got = sorted((tuple(r) for r in stream.read_current(spark, table, KEYS).collect()), key=key)
    allrows = spark.read.schema(SCHEMA).parquet(landing)
    cells = triangles.triangle_cells(allrows, "year", ["statutory_class"]).select(
        "statutory_class", "origin_idx", "dev", F.col("incremental").alias("paid"), "payments"
    )
    want = sorted((tuple(r) for r in cells.collect()), key=key)
    assert got == want


def test_kpis_and_audit_equal_batch(spark, tmp_path):
    landing = str(tmp_path / "in")
    for i in range(3):
        _land(spark, landing, i)
    allrows = spark.read.schema(SCHEMA).parquet(landing)
    table, ckpt = str(tmp_path / "kpis"), str(tmp_path / "ck1")
    stream.keep_current(stream.portfolio_kpis(stream.payment_stream(spark, landing, 2)), table, ckpt)
    assert tuple(stream.read_current(spark, table, []).first()) == tuple(insights.portfolio_kpis(allrows).first())
    table, ckpt = str(tmp_path / "audit"), str(tmp_path / "ck2")
    stream.keep_current(stream.ingest_audit(stream.payment_stream(spark, landing, 2)), table, ckpt)
    audit = {r.posted_on: r for r in stream.read_current(spark, table, ["posted_on"]).collect()}
    assert sum(r.rows for r in audit.values()) == 15
    assert sum(r.negative_lag for r in audit.values()) == 3
    assert sum(r.null_class for r in audit.values()) == 3
    assert dt.date(2025, 2, 4) in audit
