"""Named Parquet tables in a folder.

The jobs in :mod:`runoff.plans` read their inputs by name from a folder holding
``<name>.parquet`` files or directories: ``claim_payments``, ``payment_uploads``,
``loss_triangles``, ``premium_register`` and ``reserve_runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLAIM_PAYMENTS = "claim_payments"
PAYMENT_UPLOADS = "payment_uploads"
LOSS_TRIANGLES = "loss_triangles"
PREMIUM_REGISTER = "premium_register"
RESERVE_RUNS = "reserve_runs"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
