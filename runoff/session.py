"""Spark session helpers.

Jobs that cut lineage write to the shared folder named by ``spark.checkpoint.dir``
(read from the session).  Only when that setting is absent -- a local run or a
test -- is a private folder created for the run.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "runoff", memory: str = "16g"
) -> SparkSession:
    """A local session configured as the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        local = tempfile.mkdtemp(prefix="runoff-checkpoint-")
        log.warning("spark.checkpoint.dir is not set; using %s for this run only", local)
        sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used for small model tables that later stages read several times, so that a
    lost executor or a re-planned stage does not rescan the payments.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
