"""Written intermediate results."""

import pyarrow as pa

from runoff.llm.tables import saved


def test_python_functions_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "bytes": [batch.nbytes]})

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 6000, 1, 1).selectExpr("repeat('x', 3000) as text")
    found = saved(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    assert sum(r["rows"] for r in found) == 6000
    assert max(r["bytes"] for r in found) < 5 << 20
    assert spark.conf.get(name) == before
