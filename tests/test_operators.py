"""Edge cases of the building blocks, on small rows built here."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from starling.functions.columns import cubed, square
from starling.operators import relational as rel
from starling.operators.ratings import dedup_latest_ratings
from starling.operators.scan import ordered_running_totals
from starling.sources.housing import HOUSING_FIELDS, housing_with_reason, parse_fixed_width
from starling.sources.rating_lines import parse_rating_lines
from starling.sources.viewers import latest_viewer_profiles, merge_profile_history, profile_history, type_viewers


def test_rename_requires_all_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    with pytest.raises(ValueError):
        rel.rename_columns(df, ["x", "y", "z"])
    assert rel.rename_columns(df, ["w", "x", "y", "z"]).columns == ["w", "x", "y", "z"]


def test_except_distinct_treats_nulls_equal(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert [r.v for r in rel.except_distinct(left, right).collect()] == [1]


def test_top_k_breaks_ties_by_lower_id(spark):
    df = spark.createDataFrame([(3, 1.0), (1, 1.0), (2, 0.5), (4, 1.0)], "item_id int, prediction double")
    assert [r.item_id for r in rel.top_k(df, "prediction", 2, "item_id").collect()] == [1, 3]


def test_mapped_sums_and_widening(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "v int")
    assert rel.mapped_sum(df, "v").first()[0] == 6
    assert rel.mapped_sum(df, "v", square).first()[0] == 14
    assert rel.mapped_sum(df, "v", cubed).first()[0] == 36
    assert rel.mapped_sum(df.limit(0), "v").first()[0] == 0
    big = spark.createDataFrame([(50000, 300001)], "a int, b int")
    row = big.select(square("a").alias("s"), cubed("b").alias("c")).first()
    assert int(row.s) == 2500000000 and int(row.c) == 27000270000900001


def test_series(spark):
    def vals(*a):
        return [r.value for r in rel.series(spark, *a).collect()]

    assert vals(1, 5, 2) == [1, 3]
    assert vals(5, 1, 1) == [] and vals(5, 1, -1) == []
    assert vals(0, 1, 0.25) == [0, 0.25, 0.5, 0.75]
    with pytest.raises(ValueError):
        rel.series(spark, 1, 5, 0)


def test_drop_missing_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 1.0)], "id int, p double")
    assert [r.id for r in rel.drop_missing(df).collect()] == [3]


def test_dedup_precedence(spark):
    t = datetime.datetime(2024, 1, 1)
    later = datetime.datetime(2024, 1, 2)
    rows = [
        (1, 10, 3, None, later),  # NULL time loses to any time
        (1, 10, 4, 100, t),
        (1, 10, 2, 100, later),  # same time, later arrival wins
        (1, 10, 9, 500, later),  # invalid rating is dropped first
        (2, 20, 5, 7, t),
        (2, 20, 5, 7, t),  # exact repeat collapses
        (3, 30, 1, None, t),
        (3, 30, 2, None, t),  # both untimed and same arrival: greater rating
    ]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, rated_at bigint, received_at timestamp")
    got = {(r.user_id, r.item_id): (r.rating, r.rated_at) for r in dedup_latest_ratings(df).collect()}
    assert got == {(1, 10): (2, 100), (2, 20): (5, 7), (3, 30): (2, None)}


def test_ordered_scan_splits_a_hot_key_across_buckets(spark):
    # A made-up hot key with many rows over several days plus a cold key.
    rows = [(1, i, 1000 + i * 40000, i % 5 + 1) for i in range(200)] + [(2, 0, 5, 3), (2, 1, 5, 4)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, t bigint, v int")
    out = ordered_running_totals(df, "k", ["t", "o"], F.floor(F.col("t") / 86400), value="v").collect()
    by_key = {}
    for r in sorted(out, key=lambda r: (r.k, r.t, r.o)):
        by_key.setdefault(r.k, []).append(r)
    for k, seq in by_key.items():
        total, prev = 0, None
        for i, r in enumerate(seq, start=1):
            total += r.v
            assert r.seq == i and r.running_sum == total and r.prev_first == prev
            prev = r.t


def test_fixed_width_parsing_rules(spark):
    good = "".join(f"{v:>{w}}" for v, w in zip(["1.5"] * 14, [8, 7, 8, 3, 8, 8, 7, 8, 4, 7, 7, 7, 7, 7]))
    assert len(good) == 96
    touching = "12345678" + good[8:]  # a field filling its full width touches its neighbour
    full_width = "１" * 8 + good[8:]  # made-up full-width digits are not ASCII digits
    rows = [
        ("f", 1, good),
        ("f", 2, touching),
        ("f", 3, full_width),
        ("f", 4, good[:50]),
        ("f", 5, "      NA" + good[8:]),
        ("f", 6, ""),
        ("f", 7, good + "  # comment"),
        ("f", 8, good + "\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    parsed = {r.line_no: r for r in housing_with_reason(lines).collect()}
    assert parsed[1].crim == 1.5 and parsed[1].reason is None
    assert parsed[2].crim == 12345678.0 and parsed[2].zn == 1.5
    assert parsed[3].crim is None and parsed[3].reason == "bad_field"
    assert parsed[4].reason == "short" and parsed[4].medv is None
    assert parsed[5].crim is None and parsed[5].zn == 1.5
    assert parsed[6].reason == "empty"
    assert parsed[7].reason == "long" and parsed[7].medv == 1.5
    assert parsed[8].reason is None
    assert len(parse_fixed_width(lines).columns) == 2 + len(HOUSING_FIELDS)


def test_rating_line_reasons(spark):
    rows = [
        "1\t2\t3\t1600000000",
        " 4 \t5\t5\t1600000000 \r",
        "   ",
        "1\t2\t3",
        "1,2,3,4",
        "user\titem\trating\ttimestamp",
        "1\t2\t3.5\t4",
        "1\t-2\t3\t4",
        "3000000000\t2\t3\t4",
        "1\t2\t6\t4",
        "1\t2\t\t4",
    ]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(rows)], "file_name string, line_no bigint, value string")
    got = [(r.reason, r.user_id, r.rating) for r in parse_rating_lines(lines).orderBy("line_no").collect()]
    assert got == [
        (None, 1, 3),
        (None, 4, 5),
        ("empty", None, None),
        ("field_count", None, None),
        ("field_count", None, None),
        ("not_integer", None, None),
        ("not_integer", None, None),
        ("not_integer", None, None),
        ("id_range", None, None),
        ("rating_range", None, None),
        ("not_integer", None, None),
    ]


def _viewers(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, age string, gender string, occupation string, zip_code string, updated_at timestamp"
    )


def test_viewer_typing_keeps_zip_digits(spark):
    t = datetime.datetime(2024, 1, 1)
    raw = _viewers(spark, [(1, " 42 ", "m ", "  Chef", "01234", t), (2, "n/a", None, "", "", t), (3, "250", "F", None, None, t)])
    got = {r.user_id: r for r in type_viewers(raw).collect()}
    assert (got[1].age, got[1].gender, got[1].occupation, got[1].zip_code) == (42, "M", "chef", "01234")
    assert (got[2].age, got[2].gender, got[2].occupation, got[2].zip_code) == (None, None, None, None)
    assert got[3].age is None


def test_profile_history_merge_closes_previous_version(spark):
    t1, t2 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 6, 1)
    first = type_viewers(_viewers(spark, [(1, "30", "M", "chef", "01234", t1), (2, "40", "F", "nurse", "99999", t1)]))
    history = profile_history(first)
    update = type_viewers(_viewers(spark, [(1, "31", "M", "pilot", "01234", t2)]))
    merged = {(r.user_id, r.seq): r for r in merge_profile_history(history, update).collect()}
    assert merged[(1, 1)].valid_to == t2 and not merged[(1, 1)].is_current
    assert merged[(1, 2)].is_current and merged[(1, 2)].occupation == "pilot"
    assert merged[(2, 1)].is_current and merged[(2, 1)].valid_to is None
    latest = {r.user_id: r for r in latest_viewer_profiles(first.unionByName(update)).collect()}
    assert latest[1].occupation == "pilot" and latest[1].versions == 2


def test_exact_top_k_selection_matches_full_sort():
    import numpy as np

    from starling.operators.topk import _best_k

    rng = np.random.default_rng(0)
    for _ in range(300):
        rows, n, k = rng.integers(1, 20), rng.integers(1, 60), rng.integers(1, 15)
        scores = rng.integers(0, 6, (rows, n)).astype(float)  # few values: many ties
        scores[rng.random((rows, n)) < 0.2] = -np.inf  # excluded candidates
        ids = np.arange(n) * 3 + 1
        for cand_ids in (ids, np.broadcast_to(ids, scores.shape).copy()):
            chosen, valid = _best_k(scores, cand_ids, k)
            for r in range(rows):
                expected = np.lexsort((ids, -scores[r]))[: min(k, n)]
                assert list(chosen[r]) == list(expected)
                assert list(valid[r]) == list(np.isfinite(scores[r, expected]))


def test_candidate_and_title_rules(spark):
    from starling.plans.candidates import non_raters, unrated_items

    # Made-up clean ratings: viewer 1 rated every movie, viewer 2 rated one.
    clean = spark.createDataFrame(
        [(1, 10, 5), (1, 11, 4), (1, 12, 3), (2, 10, 2)], "user_id bigint, item_id bigint, rating int"
    )
    assert unrated_items(clean, 1).count() == 0
    assert sorted(r.item_id for r in unrated_items(clean, 2).collect()) == [11, 12]
    # An unknown viewer gets every rated movie; a catalogue movie nobody rated is never a candidate.
    assert sorted(r.item_id for r in unrated_items(clean, 99).collect()) == [10, 11, 12]
    assert sorted(r.user_id for r in non_raters(clean, 11).collect()) == [2]

    scored = spark.createDataFrame([(10, 0.5), (77, 0.9)], "item_id bigint, prediction double")
    catalogue = spark.createDataFrame([(10, "Ten (1990)")], "item_id bigint, title string")
    titled = {r.item_id: r.title for r in rel.attach_titles(scored, catalogue).collect()}
    assert titled == {10: "Ten (1990)", 77: None}


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (2, 20)], "a int, b int")
    assert rel.project(df, F.col("b").alias("x")).columns == ["x"]
    assert rel.with_constant(df, "user_id", 688).select("user_id").distinct().first()[0] == 688
    assert [r.a for r in rel.filter_equals(df, "a", 2).collect()] == [2, 2]
    assert sorted(r.a for r in rel.distinct_keys(df, "a").collect()) == [1, 2]
    assert rel.preview(df.orderBy("a"), 1).first().a == 1


def test_numbers_before_a_line_break_are_not_plain(spark):
    from starling.functions.columns import is_ascii_integer, is_plain_decimal, month_of_epoch_seconds

    # Invented fields, some with a deliberately misplaced line break.
    df = spark.createDataFrame([("24.0", 0), ("24.0\r", 0), ("24\n", 0), ("7", 1_600_000_000_000_000)], "v string, t bigint")
    rows = df.select("v", is_plain_decimal("v").alias("plain"), is_ascii_integer("v").alias("whole"), month_of_epoch_seconds("t").alias("m")).collect()
    assert [(r.plain, r.whole) for r in rows] == [(True, False), (False, False), (False, False), (True, True)]
    assert rows[0].m is not None and rows[3].m is None


def test_best_candidates_are_kept_without_sorting_the_others():
    import numpy as np

    from starling.operators.topk import _keep_best

    rng = np.random.default_rng(1)
    scores, ids = rng.integers(0, 40, (7, 500)).astype(np.float32), rng.permutation(500)
    best_s, best_c = np.full((7, 5), -np.inf), np.full((7, 5), np.iinfo(np.int64).max)
    for start in range(0, 500, 60):
        _keep_best(best_s, best_c, scores[:, start : start + 60], ids[start : start + 60])
    for row in range(7):
        expected = sorted(zip(-scores[row], ids))[:5]
        assert list(zip(-best_s[row], best_c[row])) == expected
