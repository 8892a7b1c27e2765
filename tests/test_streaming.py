"""Streaming jobs on a small made-up arrival-ordered stream, checked against plain Python."""

import datetime
import os
import uuid
from collections import defaultdict

import pytest

from starling.runtime import checkpoint_root
from starling.streaming import jobs
from starling.streaming.sinks import AppendLog

UTC = datetime.timezone.utc


def _made_up_rows():
    # Made-up ratings: three movies over ten hours, with some late arrivals and a junk future time.
    base = 1_700_000_000 - 1_700_000_000 % 3600
    rows = []
    for i in range(300):
        rated = base + i * 120
        delay = 30 if i % 10 else 3 * 3600 + 7  # every tenth row arrives over three hours late
        rows.append((i % 7, 1 + i % 3, 1 + i % 5, rated, rated + delay))
    rows.append((99, 2, 4, base + 10 * 365 * 86400, base + 600))  # rated years in the future
    rows.append((98, 3, None, base, base + 60))  # no rating: never counted
    return sorted(rows, key=lambda r: r[4])


def _land(spark, rows, folder, files=4):
    os.makedirs(folder)
    schema = "user_id bigint, item_id bigint, rating int, rated_at bigint, received_at timestamp"
    size = -(-len(rows) // files)
    for n, start in enumerate(range(0, len(rows), size)):
        part = [
            (u, i, r, t, datetime.datetime.fromtimestamp(a, UTC)) for u, i, r, t, a in rows[start : start + size]
        ]
        path = os.path.join(folder, f"part-{n:03d}")
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + n, 1_600_000_000 + n))
    return [os.path.join(folder, f"part-{n:03d}") for n in range(files)]


def test_hourly_counts_and_closed_windows(spark):
    rows = _made_up_rows()
    root = f"{checkpoint_root(spark).removeprefix('file:')}/stream-test-{uuid.uuid4().hex}"
    _land(spark, rows, f"{root}/landing")
    stream = spark.readStream.schema(jobs.RATING_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(f"{root}/landing")
    job = jobs.hourly_movie_counts(stream, f"{root}/out", f"{root}/ckpt").wait()

    expected = defaultdict(list)
    for u, i, r, t, a in rows:
        if r is None or not 1 <= r <= 5:
            continue
        start = t - t % 3600
        if a <= start + 7200:
            expected[(start, i)].append(r)
    got = {
        (int(row.window_start.replace(tzinfo=UTC).timestamp()), row.item_id): (row.ratings, row.mean)
        for row in job.result(spark).collect()
    }
    assert got == {k: (len(v), sum(v) / len(v)) for k, v in expected.items()}

    closed = {
        (int(row.window_start.replace(tzinfo=UTC).timestamp()), row.item_id): (row.ratings, row.mean)
        for row in jobs.closed_hourly_windows(spark, f"{root}/out").collect()
    }
    assert closed and all(got[k] == v for k, v in closed.items())
    # The job's clock is the latest arrival among rows that count in some window.
    clock = max(a for u, i, r, t, a in rows if r is not None and 1 <= r <= 5 and a <= t - t % 3600 + 7200)
    final = {k for k in got if k[0] <= clock - clock % 3600 - 3 * 3600}
    assert final <= closed.keys()


@pytest.mark.parametrize("job", ["ingest_ratings", "dedup_ratings", "late_rating_counts", "hourly_movie_counts", "trending_movies", "running_movie_stats"])
def test_results_do_not_depend_on_file_order(spark, data_root, job):
    root = f"{checkpoint_root(spark).removeprefix('file:')}/order-{uuid.uuid4().hex}"
    spark.read.parquet(f"{data_root}/sf0.001/movie_ratings.parquet").repartitionByRange(3, "received_at").write.parquet(f"{root}/landing")
    files = sorted(name for name in os.listdir(f"{root}/landing") if name.startswith("part-"))
    results = []
    for order in (files, files[::-1]):
        for age, name in enumerate(order):
            os.utime(f"{root}/landing/{name}", (1_600_000_000 + age, 1_600_000_000 + age))
        out = f"{root}/{len(results)}"
        found = getattr(jobs, job)(jobs.rating_stream(spark, f"{root}/landing"), f"{out}/out", f"{out}/ckpt").wait().result(spark)
        results.append(sorted(map(str, found.collect())))
    assert results[0] == results[1] and results[0]


@pytest.mark.parametrize("job", ["ingest_ratings", "running_movie_stats", "dedup_ratings"])
def test_batches_read_only_stored_batches_of_their_time(spark, monkeypatch, job):
    rows = [r for r in _made_up_rows() if r[2] is not None]
    root = f"{checkpoint_root(spark).removeprefix('file:')}/near-{uuid.uuid4().hex}"
    read, seen = AppendLog.read, []
    monkeypatch.setattr(AppendLog, "read", lambda log, spark, schema, batches=None: seen.append(batches) or read(log, spark, schema, batches))

    def run():
        stream = spark.readStream.schema(jobs.RATING_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{root}/landing")
        return getattr(jobs, job)(stream, f"{root}/out", f"{root}/ckpt").wait()

    _land(spark, rows, f"{root}/landing")
    run()
    assert seen == []  # the four files cover different times
    # After a restart, a file that repeats the rows of the second batch adds none of them.
    _land(spark, rows[76:152], f"{root}/landing/again", files=1)
    found = run().result(spark)
    assert [1] in seen and (found.agg({"ratings": "sum"}).first()[0] if job == "running_movie_stats" else found.count()) == len(rows)


def test_only_shared_hours_are_compared_with_stored_rows(spark, monkeypatch):
    rows = [r for r in _made_up_rows() if r[2] is not None]
    root = f"{checkpoint_root(spark).removeprefix('file:')}/hours-{uuid.uuid4().hex}"
    read, seen = AppendLog.read, []
    monkeypatch.setattr(AppendLog, "read", lambda log, spark, schema, batches=None: seen.append(batches) or read(log, spark, schema, batches))
    # The first batch has the earliest and latest rows, the second one those between them.
    hours = sorted({r[4] // 3600 for r in rows})
    outer = [r for r in rows if not hours[2] <= r[4] // 3600 <= hours[4]]
    _land(spark, outer, f"{root}/landing/a", files=1)
    _land(spark, [r for r in rows if r not in outer], f"{root}/landing/b", files=1)
    stream = spark.readStream.schema(jobs.RATING_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{root}/landing")
    found = jobs.ingest_ratings(stream, f"{root}/out", f"{root}/ckpt").wait()
    assert seen == []
    assert found.result(spark).count() == len(rows)


def _shuffles(found):
    plan = found._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_windows_are_counted_and_ranked_after_one_shuffle(spark):
    root = f"{checkpoint_root(spark).removeprefix('file:')}/trend-{uuid.uuid4().hex}"
    _land(spark, _made_up_rows(), f"{root}/landing", files=1)
    stream = spark.readStream.schema(jobs.RATING_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/landing")
    assert _shuffles(jobs.trending_movies(stream, f"{root}/out", f"{root}/ckpt").wait().result(spark)) == 1


def test_sessions_over_midnight_are_joined_after_two_shuffles(spark):
    midnight = 20_000 * 86400
    times = [midnight - 1700, midnight - 10, midnight + 1790, midnight + 86400, midnight + 86400 + 1801]  # made up
    rows = spark.createDataFrame([(1, 5 + k % 2, t) for k, t in enumerate(times)], "user_id bigint, item_id bigint, rated_at bigint")
    found = jobs.sessionize(rows)
    got = sorted((r.session_start.replace(tzinfo=UTC).timestamp(), r.ratings, r.movies) for r in found.collect())
    assert got == [(times[0], 3, 2), (times[3], 1, 1), (times[4], 1, 1)]
    assert _shuffles(jobs.sessionize(rows)) <= 2
