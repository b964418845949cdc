"""Properties of triangles and the chain ladder on generated payments."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runoff.operators import chain_ladder as cl
from runoff.operators import triangles

SCHEMA = "claim_no string, loss_date date, paid_date date, gross_paid decimal(18,2), statutory_class string"

payment = st.tuples(
    st.sampled_from(["Motor", "motor", "Fire ", None]),
    st.dates(dt.date(2015, 1, 1), dt.date(2020, 12, 31)),
    st.integers(-40, 2000),
    st.one_of(st.none(), st.decimals(-500, 100000, places=2, allow_nan=False, allow_infinity=False)),
)


def _frame(spark, rows):
    data = [
        (f"C{i}", loss, loss + dt.timedelta(days=lag), None if amt is None else Decimal(amt), cls)
        for i, (cls, loss, lag, amt) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payment, min_size=1, max_size=40))
def test_triangle_properties(spark, rows):
    df = _frame(spark, rows)
    tri = triangles.payments_triangle(df, "year", ["statutory_class"]).cache()
    # Past cells hold every payment with dev >= 0, NULL amounts as 0.
    kept = df.where(F.year("paid_date") >= F.year("loss_date")).agg(F.sum("gross_paid")).first()[0] or 0
    total = tri.agg(F.sum("incremental")).first()[0] or 0
    assert Decimal(total) == Decimal(kept)
    # Differencing the cumulative gives the increments with gaps as 0; the future is NULL.
    rows_out = tri.orderBy("statutory_class", "origin_idx", "dev").collect()
    prev = {}
    for r in rows_out:
        key = (r.statutory_class, r.origin_idx)
        if not r.is_past:
            assert r.cumulative is None and r.incremental is None
            continue
        inc = r.incremental if r.incremental is not None else 0
        assert r.cumulative - prev.get(key, 0) == inc
        prev[key] = r.cumulative
    # The oldest origin of each class has no IBNR (no tail factor).
    ladder = cl.chain_ladder(tri, cl.development_factors(tri, ["statutory_class"]), ["statutory_class"])
    first = ladder.groupBy("statutory_class").agg(F.min_by("ibnr", "origin_idx").alias("ibnr")).collect()
    assert all(abs(r.ibnr) < 1e-6 for r in first)


def test_results_do_not_depend_on_partitioning(spark):
    rows = [("Motor", dt.date(2016 + i % 5, 1 + i % 12, 1), 30 * (i % 40), Decimal(100 + i)) for i in range(300)]
    df = _frame(spark, rows)
    a = triangles.payments_triangle(df, "quarter", ["statutory_class"])
    b = triangles.payments_triangle(df.repartition(7).orderBy(F.rand(1)), "quarter", ["statutory_class"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
