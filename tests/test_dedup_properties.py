"""Property test: the clean table equals picking, per pair, the max of (timed, rated_at, received_at, rating)."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starling.operators.ratings import dedup_latest_ratings

T0 = datetime.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),  # user
        st.integers(1, 3),  # item
        st.one_of(st.none(), st.integers(-1, 7)),  # rating, sometimes invalid
        st.one_of(st.none(), st.integers(0, 4)),  # rated_at, often tied or missing
        st.integers(0, 3),  # received_at offset in seconds
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_clean_table_matches_precedence(spark, rows):
    data = [(u, i, r, t, T0 + datetime.timedelta(seconds=a)) for u, i, r, t, a in rows]
    df = spark.createDataFrame(data, "user_id bigint, item_id bigint, rating int, rated_at bigint, received_at timestamp")
    got = {(r.user_id, r.item_id): (r.rating, r.rated_at, r.received_at) for r in dedup_latest_ratings(df).collect()}
    best = {}
    for u, i, r, t, a in data:
        if r is None or not 1 <= r <= 5:
            continue
        key = (t is not None, t if t is not None else 0, a, r)
        if (u, i) not in best or key > best[(u, i)][0]:
            best[(u, i)] = (key, (r, t, a))
    assert got == {k: v for k, (_, v) in best.items()}
