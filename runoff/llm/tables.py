"""Helpers shared by the corpus operators: named tables and written intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from runoff.session import work_dir
from runoff.sources.tables import read_table

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"
#: Whether Spark removes shuffle files at the end of each execution.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most bytes that Spark hands to a Python function at once; each task holds them several times over.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of the folder."""
    return read_table(spark, tables_dir, DOCUMENTS)


@contextmanager
def settings(spark: SparkSession, *own: tuple[str, str]) -> Iterator[None]:
    """Run with these settings of the session, and put back what it had."""
    before = [(name, spark.conf.get(name, None)) for name, _ in own]
    try:
        for name, value in own:
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before:
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and continue from that copy.

    Spark knows the size of a written table, so later joins pick a broadcast only where
    it fits, and a lost executor costs a read instead of a recomputation.  The shuffle files
    of the write are no longer needed then, so Spark removes them at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with settings(spark, (SHUFFLE_CLEANUP, "true"), BATCH_BYTES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def record_batches(rows: int = 1 << 16, **columns: list) -> Iterator[pa.RecordBatch]:
    """The named columns as Arrow batches of at most ``rows`` rows."""
    for i in range(0, max(map(len, columns.values())), rows):
        yield pa.RecordBatch.from_pydict({name: values[i : i + rows] for name, values in columns.items()})


class Shared:
    """A broadcast value of any class, also one that the executors cannot import."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self.data, self.loaded = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    def __getstate__(self) -> dict:
        return {"data": self.data, "loaded": None}

    @property
    def value(self) -> object:
        """The value, unpacked once per task."""
        if self.loaded is None:
            self.loaded = cloudpickle.loads(self.data.value)
        return self.loaded
