"""Files that the jobs write, read back: headers, missing values and class names."""

import datetime as dt
from decimal import Decimal

import pytest

from runoff.plans import claims, uploads


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up payments whose class names look like numbers."""
    d = dt.date
    rows = [
        ("1", d(2020, 1, 5), d(2020, 3, 1), Decimal(10), "010"), ("2", d(2020, 2, 5), d(2021, 3, 1), Decimal(20), "010"),
        ("3", d(2021, 2, 5), d(2021, 3, 1), Decimal(30), "10"), ("4", d(2021, 2, 5), None, Decimal(40), None), ("5", d(2021, 2, 5), d(2021, 4, 1), Decimal(50), None),
    ]
    schema = "claim_no string, loss_date date, paid_date date, gross_paid decimal(18,2), statutory_class string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "claim_payments.parquet"))
    lines = [("a.csv", i + 2, r[0], str(r[1]), str(r[2]), str(r[3]), r[4], None) for i, r in enumerate(rows)]
    schema = "source_file string, line_no long, Claim_No string, Loss_Date string, Paid_Date string, Gross_Paid string, Statutory_Class string, Remarks string"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "payment_uploads.parquet"))
    return str(tmp_path)


def test_class_names_stay_text(spark, tables):
    for job in (uploads.upload_to_cumulative_triangle, claims.triangle_wide_export):
        assert {r[0] for r in job(spark, tables).select("statutory_class").collect()} == {"010", "10", None}


def test_triangle_is_written_per_class(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    tri = claims.cumulative_triangle_yearly(spark, tables, out, dt.date(2024, 1, 2))
    assert {(r.origin, r.dev): r.cumulative for r in tri.where("statutory_class = '010'").collect()} == {("2020", 0): 10, ("2020", 1): 30}
    text = spark.read.text(f"{out}/cumulative_triangle_2024-01-02/statutory_class=010")
    assert sorted(r[0] for r in text.collect()) == ["2020,10.00,30.00", "origin,0,1"]


def test_valuation_extract_is_written(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    assert claims.valuation_extract_quarterly(spark, tables, out).count() == 5
    written = [r[0] for r in spark.read.text(f"{out}/valuation_data_quarterly").collect()]
    assert "acc_quarters,gross_paid,dev_period" in written and "Q1-2021,40.00,NA" in written
