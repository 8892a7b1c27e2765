"""Streaming jobs over rating rows that arrive in ``received_at`` order.

Every job reads a folder of Parquet files as a stream (Spark's file source
processes files in arrival order and records its progress in the query's
checkpoint), writes through an exactly-once sink, and can be stopped and
restarted at any point: the checkpoint holds source offsets and operator
state, and sinks overwrite a re-run batch's output.

No job depends on the order in which files land.  Distinct rows are found by
comparing a batch with the stored rows of the same arrival times, as exact
repeats share ``received_at``.  Counts are stored as one partial count a batch
and added when read.  Lateness rules ("counted only if it arrived at most an
hour after the window end") are applied row by row.  So there is no watermark
that could drop rows, and no operator state that grows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.functions.columns import day_of_timestamp
from starling.operators.ratings import valid_star
from starling.sources.tables import RATING_COLUMNS
from starling.streaming.sinks import AppendLog, UpsertLog

RATING_SCHEMA = "user_id bigint, item_id bigint, rating int, rated_at bigint, received_at timestamp"
SESSION_GAP_SECONDS = 1800


def rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Rating rows from the Parquet files landing in ``source``, oldest files first."""
    return (
        spark.readStream.schema(RATING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _valid(df: DataFrame) -> DataFrame:
    return df.where(valid_star() & F.col("rated_at").isNotNull())


def _arrival_hour() -> Column:
    return F.floor(F.unix_micros("received_at") / 3_600_000_000)


class _Seen:
    """The rows that earlier batches stored in ``logs``.

    For each batch and hour of arrival, the first and last arrival are known.  Only rows of hours
    in which an earlier batch has rows of the same time are compared with stored ones, so files that
    land a little out of order cost no more than the hours they share.  These times are read from
    the logs once after a start.
    """

    def __init__(self, *logs: AppendLog):
        self.logs = logs
        self.spans: dict[int, dict[int, tuple[int, int]]] | None = None

    @staticmethod
    def _spans(rows: DataFrame, *keys: str) -> list:
        arrived = F.unix_micros("received_at")
        hours = rows.where(F.col("received_at").isNotNull()).groupBy(*keys, _arrival_hour().alias("hour"))
        return hours.agg(F.min(arrived), F.max(arrived)).collect()  # one row for each hour of a batch

    def _stored_spans(self, spark: SparkSession) -> dict[int, dict[int, tuple[int, int]]]:
        stored = reduce(DataFrame.unionByName, [log.read(spark, "received_at timestamp, batch_id bigint") for log in self.logs])
        spans: dict[int, dict[int, tuple[int, int]]] = {}
        for batch, hour, first, last in self._spans(stored, "batch_id"):
            spans.setdefault(batch, {})[hour] = first, last
        return spans

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Distinct rows of a batch that no earlier batch has stored."""
        spark = batch.sparkSession
        rows = batch.select(*RATING_COLUMNS)
        if self.spans is None:
            self.spans = self._stored_spans(spark) if batch_id else {}
        own = {hour: (first, last) for hour, first, last in self._spans(batch)}
        near, hours = [], set()
        for b, known in self.spans.items():
            both = {h for h in own.keys() & known.keys() if known[h][0] <= own[h][1] and known[h][1] >= own[h][0]}
            if b < batch_id and both:
                near.append(b)
                hours |= both
        self.spans[batch_id] = own
        if not near:
            return rows.distinct()
        shared = F.coalesce(_arrival_hour().isin(sorted(hours)), F.lit(False))
        low, high = own[min(hours)][0], own[max(hours)][1]
        arrived = F.col("received_at").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))
        again = rows.where(shared).distinct()
        for log in self.logs:
            stored = log.read(spark, RATING_SCHEMA, near).where(arrived & shared)
            same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in RATING_COLUMNS])
            again = again.alias("new").join(stored.alias("old"), same, "left_anti")
        return rows.where(~shared).distinct().unionByName(again)


def _seconds(c: Column | str) -> Column:
    """Timestamp of epoch seconds; NULL beyond the range of timestamps."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(c) < 9_000_000_000_000, F.timestamp_seconds(c))


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return (writer.trigger(availableNow=True) if once else writer).start()


class Job:
    """A started streaming query and the way to read its result table."""

    def __init__(self, query: StreamingQuery, reader):
        self.query = query
        self._reader = reader

    def wait(self) -> "Job":
        self.query.awaitTermination()
        return self

    def result(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark)


def ingest_ratings(stream: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> Job:
    """Append each distinct valid row once to ``<out>/table``; invalid rows go to ``<out>/quarantine``."""
    table, quarantine = AppendLog(f"{out_root}/table"), AppendLog(f"{out_root}/quarantine")
    seen = _Seen(table, quarantine)
    ok = valid_star() & F.col("rated_at").isNotNull()

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = seen.unseen(batch, batch_id).persist()
        table.write(new.where(ok), batch_id)
        quarantine.write(new.where(~ok), batch_id)
        new.unpersist()

    q = _start(stream, sink, checkpoint, once=once)
    return Job(q, lambda spark: table.read(spark, RATING_SCHEMA))


def dedup_ratings(stream: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> Job:
    """Pass every distinct row (valid or not) exactly once to an append-only table."""
    table = AppendLog(f"{out_root}/table")
    seen = _Seen(table)
    q = _start(stream, lambda batch, batch_id: table.write(seen.unseen(batch, batch_id), batch_id), checkpoint, once=once)
    return Job(q, lambda spark: table.read(spark, RATING_SCHEMA))


def late_rating_counts(stream: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> Job:
    """Rows per UTC arrival day split by how late they arrived after being rated."""
    # Decimal arithmetic: any bigint rated_at, however absurd, compares without overflow.
    delay = F.unix_micros("received_at").cast("decimal(38,0)") - F.col("rated_at").cast("decimal(38,0)") * 1_000_000
    hour, day = 3600 * 1_000_000, 86400 * 1_000_000
    counts = {
        "rows": F.lit(True),
        "on_time": (delay >= 0) & (delay <= hour),
        "late": (delay > hour) & (delay <= day),
        "very_late": delay > day,
        "early": delay < 0,
        "untimed": F.col("rated_at").isNull(),
    }
    log = AppendLog(out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy(day_of_timestamp("received_at").alias("day"))
        log.write(per_day.agg(*[F.count(F.when(test, 1)).alias(name) for name, test in counts.items()]), batch_id)

    q = _start(stream, sink, checkpoint, once=once)
    schema = "day date, " + ", ".join(f"{name} bigint" for name in counts)
    return Job(q, lambda spark: log.read(spark, schema).groupBy("day").agg(*[F.sum(name).alias(name) for name in counts]))


def _event_windows(stream: DataFrame, length_hours: int) -> DataFrame:
    """Explode each valid row into the hourly-aligned windows of ``length_hours`` holding its event time.

    A row counts in a window only if it arrived at most one hour after the window end.
    """
    hour = F.floor(F.col("rated_at") / 3600)
    exploded = _valid(stream).withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(length_hours - 1))))
    start = (hour - F.col("_k")) * 3600
    end = start + length_hours * 3600
    return (
        exploded.withColumn("_start", start)
        .withColumn("_end", end)
        .where(F.unix_micros("received_at").cast("decimal(38,0)") <= (F.col("_end") + 3600).cast("decimal(25,0)") * 1_000_000)
    )


def _windowed_counts(stream: DataFrame, length_hours: int) -> DataFrame:
    return (
        _event_windows(stream, length_hours)
        .groupBy("_start", "item_id", F.window("received_at", "1 hour").alias("arrival"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").cast("bigint").alias("rating_sum"))
        .select(
            F.col("_start").alias("start_s"),
            "item_id",
            F.unix_micros("arrival.start").alias("arrival"),
            "ratings",
            "rating_sum",
        )
    )


_WINDOW_SCHEMA = "start_s bigint, item_id bigint, arrival bigint, ratings bigint, rating_sum bigint"


def _hourly_result(rows: DataFrame) -> DataFrame:
    per = rows.groupBy("start_s", "item_id").agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"))
    return per.select(
        _seconds("start_s").alias("window_start"),
        _seconds(F.col("start_s") + 3600).alias("window_end"),
        "item_id",
        "ratings",
        (F.col("rating_sum") / F.col("ratings")).alias("mean"),
    )


# A window gains rows until an hour after its end (lateness rule); another hour leaves
# room for files that land a little out of order.
_CLOSE_AFTER_START_S = 3 * 3600
_CLOCK_SCHEMA = "clock bigint"
# The log is partitioned by 30-day spans of event time, so closing windows reads one or two spans.
_SPAN_S = 30 * 86400


def hourly_movie_counts(stream: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> Job:
    """Ratings and mean per movie and UTC hour of event time, late arrivals dropped per window.

    The result table is complete at any time.  In addition, each micro-batch
    writes to ``<out>/closed`` the windows that became final in it: windows
    starting at least three hours before the start of the latest arrival hour
    among the rows counted so far.  A window that gains rows from a file that
    landed late is written again.  The log is partitioned by 30-day spans of
    event time, so finding new final windows reads only the spans concerned.
    """
    log = AppendLog(f"{out_root}/counts", partition_by=("span",))
    closed = AppendLog(f"{out_root}/closed")
    clock_log = AppendLog(f"{out_root}/_clock")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = _windowed_counts(batch, 1).withColumn("span", F.floor(F.col("start_s") / _SPAN_S)).persist()
        log.write(counted.hint("rebalance", "span"), batch_id)  # a few files for each span, not one from every task
        seen = clock_log.read(spark, f"{_CLOCK_SCHEMA}, batch_id bigint").where(F.col("batch_id") < batch_id)
        before = seen.agg(F.max("clock")).first()[0]
        newest = counted.agg(F.max("arrival")).first()[0]
        clock = max(c for c in (before, newest // 1_000_000 if newest is not None else None, 0) if c is not None)
        clock_log.write(spark.createDataFrame([(clock,)], _CLOCK_SCHEMA), batch_id)
        low, high = (before or 0) - _CLOSE_AFTER_START_S, clock - _CLOSE_AFTER_START_S
        spans = F.col("span").between(low // _SPAN_S, high // _SPAN_S)
        window = (F.col("start_s") > low) & (F.col("start_s") <= high)
        rows = log.read(spark, _WINDOW_SCHEMA)
        again = counted.where(F.col("start_s") <= low).select("span", "start_s", "item_id").distinct()
        reopened = F.col("span").isin([r[0] for r in again.select("span").distinct().collect()])  # one number for 30 days
        final = rows.where(spans & window).unionByName(rows.where(reopened).join(again, ["span", "start_s", "item_id"], "left_semi"))
        closed.write(_hourly_result(final), batch_id)
        counted.unpersist()

    q = _start(stream, sink, checkpoint, once=once)
    return Job(q, lambda spark: _hourly_result(log.read(spark, _WINDOW_SCHEMA)))


_CLOSED_SCHEMA = "window_start timestamp, window_end timestamp, item_id bigint, ratings bigint, mean double"


def closed_hourly_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Hourly windows that were final when written, each as it was written last."""
    return UpsertLog(f"{out_root}/closed", ["window_start", "item_id"]).read(spark, _CLOSED_SCHEMA).select("window_start", "window_end", "item_id", "ratings", "mean")


def _sliding_counts(stream: DataFrame, length_hours: int) -> DataFrame:
    """Counts per (event hour, movie, reach, arrival hour) for windows sliding by one hour.

    A row with event hour h lies in the windows starting at h - k hours for
    k = 0 .. length_hours - 1, and counts in window k only if it arrived at
    most one hour after that window's end, i.e. k <= reach.  Grouping by the
    reach keeps one state entry per group of alike rows instead of one per
    row and window; windows are expanded from the aggregated rows when read.
    """
    hour_s = F.floor(F.col("rated_at") / 3600) * 3600
    hours_left = (hour_s + (length_hours + 1) * 3600).cast("double") / 3600 - F.ceil(F.unix_micros("received_at") / 3_600_000_000)
    reach = F.greatest(F.lit(-1.0), F.least(hours_left, F.lit(length_hours - 1.0))).cast("int")
    return (
        _valid(stream)
        .withColumn("_h", hour_s.cast("bigint"))
        .withColumn("_reach", reach)
        .where(F.col("_reach") >= 0)
        .groupBy("_h", "item_id", "_reach", F.window("received_at", "1 hour").alias("arrival"))
        .agg(F.count(F.lit(1)).alias("ratings"))
        .select(
            F.col("_h").alias("hour_s"),
            "item_id",
            F.col("_reach").alias("reach"),
            F.unix_micros("arrival.start").alias("arrival"),
            "ratings",
        )
    )


# Stored groups that one task expands into their windows; about five million counts.
_GROUPS_PER_TASK = 200_000


def trending_movies(stream: DataFrame, out_root: str, checkpoint: str, k: int = 10, once: bool = True) -> Job:
    """Top k movies by counted rows in 24-hour windows sliding by one hour."""
    length = 24
    log = AppendLog(out_root)
    q = _start(stream, lambda batch, batch_id: log.write(_sliding_counts(batch, length), batch_id), checkpoint, once=once)
    schema = "hour_s bigint, item_id bigint, reach int, arrival bigint, ratings bigint"

    def read(spark: SparkSession) -> DataFrame:
        groups = log.read(spark, schema)
        # A group goes to the one or two days in which its windows start.  All windows of a day are
        # counted and ranked where the day's groups lie, so the 24 windows of a row are never shuffled.
        tasks = max(spark.sparkContext.defaultParallelism, groups.count() // _GROUPS_PER_TASK)
        first, last, day = F.col("hour_s") - F.col("reach") * 3600, F.col("hour_s"), F.lit(86400).cast("bigint")
        days = groups.withColumn("_day", F.explode(F.sequence(first - F.pmod(first, day), last - F.pmod(last, day), day)))
        starts = F.sequence(F.greatest(first, F.col("_day")), F.least(last, F.col("_day") + 23 * 3600), F.lit(3600).cast("bigint"))
        per = (
            days.repartition(tasks, "_day")
            .select("_day", F.explode(starts).alias("start_s"), "item_id", "ratings")
            .groupBy("_day", "start_s", "item_id")
            .agg(F.sum("ratings").alias("ratings"))
        )
        w = Window.partitionBy("_day", "start_s").orderBy(F.desc("ratings"), F.asc("item_id"))
        return (
            per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(
                _seconds("start_s").alias("window_start"),
                _seconds(F.col("start_s") + length * 3600).alias("window_end"),
                "rank",
                "item_id",
                "ratings",
            )
        )

    return Job(q, read)


def latest_rating_upsert(stream: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> Job:
    """Keep each viewer's latest valid rating per movie from the stream.

    Each micro-batch is reduced to its winner per (viewer, movie) and merged
    into the stored table, whose read side applies the same precedence across
    batches: greatest rated_at (NULL loses), then received_at, then rating.
    The precedence is a maximum, so merging is order-free and a late, older
    row never replaces a newer one.
    """
    log = AppendLog(out_root)
    key = F.struct(F.col("rated_at").isNotNull().alias("timed"), "rated_at", "received_at", "rating")

    def reduce(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "item_id")
            .agg(F.max(key).alias("w"))
            .select("user_id", "item_id", "w.rating", "w.rated_at", "w.received_at")
        )

    q = _start(stream.where(valid_star()), lambda b, i: log.write(reduce(b), i), checkpoint, once=once)
    return Job(q, lambda spark: reduce(log.read(spark, RATING_SCHEMA)))


def running_movie_stats(stream: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> Job:
    """Per-movie count, mean and last arrival over distinct valid rows (exact repeats once)."""
    rows, log = AppendLog(f"{out_root}/rows"), AppendLog(f"{out_root}/totals")
    seen = _Seen(rows)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = seen.unseen(batch.where(valid_star()), batch_id).persist()
        rows.write(new, batch_id)
        totals = new.groupBy("item_id").agg(
            F.count(F.lit(1)).alias("ratings"),
            F.sum("rating").cast("bigint").alias("rating_sum"),
            F.max("received_at").alias("last_received_at"),
        )
        log.write(totals, batch_id)
        new.unpersist()

    q = _start(stream, sink, checkpoint, once=once)
    schema = "item_id bigint, ratings bigint, rating_sum bigint, last_received_at timestamp"

    def read(spark: SparkSession) -> DataFrame:
        per = log.read(spark, schema).groupBy("item_id").agg(
            F.sum("ratings").alias("ratings"),
            F.sum("rating_sum").alias("rating_sum"),
            F.max("last_received_at").alias("last_received_at"),
        )
        return per.select("item_id", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean"), "last_received_at")

    return Job(q, read)


def sessionize(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions per viewer: runs of ratings at most ``gap_seconds`` apart.

    The rows of one viewer and day are cut into runs first, so a viewer with a huge history
    is spread over many tasks.  Runs of neighbouring days are then joined where the gap allows
    it; a day holds few runs however many ratings it has, so a viewer's runs fit one task.
    """
    day = Window.partitionBy("user_id", "_day").orderBy("rated_at")
    viewer = Window.partitionBy("user_id").orderBy("start_s")

    def start(time: str, previous: str, order: WindowSpec) -> Column:
        """Start of the run that a row belongs to, given the column that ends the row before."""
        return F.last(F.when(F.col(previous).isNull() | (F.col(time) - F.col(previous) > gap_seconds), F.col(time)), ignorenulls=True).over(order)

    timed = rows.select("user_id", "item_id", "rated_at", F.floor(F.col("rated_at") / 86400).alias("_day"))
    runs = (
        timed.withColumn("_previous", F.lag("rated_at").over(day))
        .withColumn("start_s", start("rated_at", "_previous", day))
        .groupBy("user_id", "_day", "start_s")
        .agg(F.count(F.lit(1)).alias("ratings"), F.collect_set("item_id").alias("items"), F.max("rated_at").alias("last_s"))
    )
    joined = runs.withColumn("_previous", F.lag("last_s").over(viewer)).withColumn("session_s", start("start_s", "_previous", viewer))
    return joined.groupBy("user_id", "session_s").agg(
        F.sum("ratings").alias("ratings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("bigint").alias("movies"),
        F.max("last_s").alias("last_s"),
    ).select(
        "user_id",
        F.timestamp_seconds("session_s").alias("session_start"),
        F.timestamp_seconds(F.col("last_s") + gap_seconds).alias("session_end"),
        "ratings",
        "movies",
    )


def rating_sessions(stream: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> Job:
    """Keep every valid row of the stream (no lateness cut-off) and sessionize the stored rows.

    Because a row may arrive months late and join or merge earlier sessions,
    sessions are derived from the complete stored history rather than from
    bounded operator state.
    """
    log = AppendLog(out_root)
    q = _start(_valid(stream), log.write, checkpoint, once=once)
    return Job(q, lambda spark: sessionize(log.read(spark, RATING_SCHEMA)))
