"""Property test: the bucketed ordered scan equals a plain running computation per key."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starling.operators.scan import ordered_running_totals

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3]),  # key 1 is hot
        st.integers(min_value=0, max_value=9),  # tie-break column
        st.integers(min_value=0, max_value=5 * 86400),  # time over several day buckets
        st.integers(min_value=1, max_value=5),  # value
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_bucketed_scan_matches_running_totals(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, o bigint, t bigint, v bigint")
    got = {
        (r.k, r.o, r.t): (r.seq, r.prev_first, r.running_sum, r.running_max)
        for r in ordered_running_totals(
            df.withColumn("m", F.when(F.col("v") >= 3, F.col("t"))),
            "k",
            ["t", "o"],
            F.floor(F.col("t") / 86400),
            value="v",
            max_value="m",
        ).collect()
    }
    expected = {}
    for key in {r[0] for r in rows}:
        total, prev, best = 0, None, None
        for i, (k, o, t, v) in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1])), 1):
            total += v
            if v >= 3:
                best = t if best is None else max(best, t)
            expected[(k, o, t)] = (i, prev, total, best)
            prev = t
    assert got == expected
