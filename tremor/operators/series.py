"""Per-device one-second series: means, bounds, grid, interpolation, trimming.

Long form throughout: ``(deviceid, t, value)`` with NULL for a missing second.
Nothing is ordered over a whole device in one task: neighbouring observations
are found inside (device, hour bucket) groups, and only the first and last
observation of each bucket look across to the adjacent bucket through a small
per-bucket table. A device holding a third of all rows is therefore spread
over as many tasks as it has active hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_ARRIVAL = ("arrival_partition", "arrival_offset", "arrival_pos")
BUCKET_SECONDS = 3600


def second_of(ts: Column) -> Column:
    """Truncate (not round) a timestamp to its whole second."""
    return F.date_trunc("second", ts)


def second_means(rows: DataFrame, value: str = "z", time: str = "date",
                 arrival: tuple[str, ...] = HISTORY_ARRIVAL) -> DataFrame:
    """Mean of ``value`` per device and calendar second, each arrival once.

    Copies of a reading are identical, so they share (deviceid, second): one
    hash exchange on that pair removes the copies and feeds the average with
    no second shuffle. The hot device is spread over its seconds.
    """
    r = rows.select("deviceid", second_of(F.col(time)).alias("t"),
                    F.col(value).cast("double").alias("_v"), *arrival)
    r = r.repartition("deviceid", "t").dropDuplicates(["deviceid", "t", *arrival])
    return r.groupBy("deviceid", "t").agg(F.avg("_v").alias("value"),
                                          F.count(F.lit(1)).alias("n"))


def downsample_mean(rows: DataFrame, value: str = "z", time: str = "date",
                    arrival: tuple[str, ...] = HISTORY_ARRIVAL) -> DataFrame:
    return second_means(rows, value, time, arrival).select("deviceid", "t", "value")


def time_bounds(rows: DataFrame, time: str = "date") -> DataFrame:
    """Earliest and latest whole second over all devices (one row, NULLs if empty)."""
    s = second_of(F.col(time))
    return rows.agg(F.min(s).alias("first"), F.max(s).alias("last"))


def _seconds(obs: DataFrame) -> DataFrame:
    return obs.select("deviceid", F.unix_seconds("t").alias("s"), "value")


def neighbours(obs: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
               skip_nan: bool = False) -> DataFrame:
    """Each observed second with the previous and next observed second of its device.

    Input ``(deviceid, t, value)``, one row per observed second. Output adds
    ``s`` (epoch seconds), ``prev_s, prev_v, next_s, next_v`` (NULL at the ends).
    With ``skip_nan`` seconds without a number count as not observed, and
    ``prev_hole, next_hole`` tell whether one lies before the neighbour.
    """
    o = _seconds(obs).withColumn("b", F.floor(F.col("s") / F.lit(bucket_seconds)))
    no_number = F.col("value").isNull() | F.isnan("value")
    o = o.withColumns({"hole": no_number if skip_nan else F.lit(False),
                       "at": F.when(~no_number, F.col("s")) if skip_nan else F.col("s"),
                       "v": F.when(~no_number, F.col("value")) if skip_nan else F.col("value")})
    nulls = "IGNORE NULLS" if skip_nan else ""

    def near(function: str, column: str, within: str) -> Column:
        return F.expr(f"{function}({column}) {nulls if column != 'hole' else ''} OVER ({within})")

    inside, across = "PARTITION BY deviceid, b ORDER BY s", "PARTITION BY deviceid ORDER BY b"
    o = o.select("*", *[near(f, c, inside).alias(f"{name}_{c}") for f, name in
                        (("lag", "prev"), ("lead", "next")) for c in ("at", "v", "hole")])
    ends = o.groupBy("deviceid", "b").agg(
        F.min("at").alias("head_at"), F.min_by("v", "at").alias("head_v"),
        F.min_by("hole", "s").alias("head_hole"), F.max("at").alias("tail_at"),
        F.max_by("v", "at").alias("tail_v"), F.max_by("hole", "s").alias("tail_hole"))
    before = [F.expr(f"lag(tail_{c}) {nulls if c != 'hole' else ''} OVER ({across})").alias(f"pb_{c}")
              for c in ("at", "v", "hole")]
    after = [F.expr(f"lead(head_{c}) {nulls if c != 'hole' else ''} OVER ({across})").alias(f"nb_{c}")
             for c in ("at", "v", "hole")]
    links = ends.select("deviceid", "b", *before, *after)
    o = o.where(~F.col("hole"))
    names = ["prev_at", "prev_v", "next_at", "next_v", "prev_hole", "next_hole"]
    inner = o.where(F.col("prev_at").isNotNull() & F.col("next_at").isNotNull())

    def linked(name: str) -> Column:
        side, what = name.split("_")
        own = "prev_at" if side == "prev" else "next_at"
        link = F.col(f"{side[0]}b_{what}")
        if what == "hole":
            return F.coalesce(name, link, F.lit(False)).alias(name)
        return F.when(F.col(own).isNotNull(), F.col(name)).otherwise(link).alias(name)

    edge = (o.where(F.col("prev_at").isNull() | F.col("next_at").isNull())
            .join(links, ["deviceid", "b"], "left")
            .select("deviceid", "s", "value", *[linked(n) for n in names]))
    found = inner.select("deviceid", "s", "value", *names).unionByName(edge)
    found = found.withColumnsRenamed({"prev_at": "prev_s", "next_at": "next_s"})
    return found if skip_nan else found.drop("prev_hole", "next_hole")


#: Seconds that a gap is cut into before it is filled, so that no row holds a long one.
CHUNK_SECONDS = 3600


def each_second(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """``rows`` once per whole number from ``first`` to ``last`` (none if it is smaller)."""
    step = F.lit(CHUNK_SECONDS).cast("long")
    ranges = rows.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    chunks = ranges.withColumn("_from", F.explode(F.sequence("_first", "_last", step)))
    to = F.least(F.col("_from") + step - 1, "_last")
    return chunks.withColumn(name, F.explode(F.sequence("_from", to))).drop("_first", "_last", "_from")


def _expand_segments(nb: DataFrame, fill: bool) -> DataFrame:
    """Seconds from each observation up to (not including) the next one."""
    gap = F.coalesce(F.col("next_s") - F.col("s"), F.lit(1))
    k = F.col("k")
    interp = F.col("value") + (F.col("next_v") - F.col("value")) * k / (F.col("next_s") - F.col("s"))
    value = F.when(k == 0, F.col("value")).otherwise(interp if fill else F.lit(None))
    return (each_second(nb.select("deviceid", "s", "value", "next_s", "next_v"),
                        F.lit(0).cast("long"), gap - 1, "k")
            .select("deviceid", F.timestamp_seconds(F.col("s") + k).alias("t"),
                    value.cast("double").alias("value")))


def _outer_gaps(obs: DataFrame) -> DataFrame:
    """NULL seconds before a device's first and after its last observation,
    out to the global bounds."""
    sec = _seconds(obs)
    g = sec.agg(F.min("s").alias("gf"), F.max("s").alias("gl"))
    gf, gl = g.select("gf").scalar(), g.select("gl").scalar()
    dev = sec.groupBy("deviceid").agg(F.min("s").alias("df"), F.max("s").alias("dl"))
    bounds = dev.withColumns({"gf": gf, "gl": gl})
    outside = each_second(bounds, F.col("gf"), F.col("df") - 1, "s").unionByName(
        each_second(bounds, F.col("dl") + 1, F.col("gl"), "s"))
    return outside.select("deviceid", F.timestamp_seconds("s").alias("t"),
                          F.lit(None).cast("double").alias("value"))


def align_to_grid(obs: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every device on every second between the global first and last second;
    NULL where the device has no observation."""
    return _expand_segments(neighbours(obs, bucket_seconds), fill=False).unionByName(_outer_gaps(obs))


def interpolate_linear(obs: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The grid with inner gaps filled on straight lines; outer gaps stay NULL."""
    return _expand_segments(neighbours(obs, bucket_seconds), fill=True).unionByName(_outer_gaps(obs))


def dense_series(obs: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each device's seconds from its first to its last observation, gaps filled."""
    return _expand_segments(neighbours(obs, bucket_seconds), fill=True)


def trim_series(obs: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Dense series without NULL or NaN; a device left empty gets 0.0 at the global first second."""
    dense = dense_series(obs, bucket_seconds)
    kept = dense.where(F.col("value").isNotNull() & ~F.isnan("value"))
    first = obs.agg(F.min("t")).scalar()
    finite = F.when(F.col("value").isNotNull() & ~F.isnan("value"), 1)
    emptied = (obs.groupBy("deviceid").agg(F.max(finite).alias("_any"))
               .where(F.col("_any").isNull())
               .select("deviceid", first.alias("t"), F.lit(0.0).alias("value")))
    return kept.unionByName(emptied)


SESSION_GAP_SECONDS = 120


def device_sessions(obs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Recording sessions per device: runs of observed seconds with no gap
    longer than ``gap_seconds``.

    (deviceid, sessions, first, last, active_seconds, observed_seconds).
    A session starts at an observation with no predecessor within the gap and
    ends at one with no successor within it; starts and ends alternate, so
    the total session length is the sum of ends minus the sum of starts plus
    one second per session. Only the neighbour search looks across
    observations, so no device is gathered into one task.
    """
    nb = neighbours(obs, bucket_seconds)
    starts = F.col("prev_s").isNull() | (F.col("s") - F.col("prev_s") > gap_seconds)
    ends = F.col("next_s").isNull() | (F.col("next_s") - F.col("s") > gap_seconds)
    g = nb.groupBy("deviceid").agg(
        F.sum(F.when(starts, 1).otherwise(0)).cast("long").alias("sessions"),
        F.min("s").alias("_first"), F.max("s").alias("_last"),
        F.sum(F.when(starts, F.col("s")).otherwise(0)).alias("_start_sum"),
        F.sum(F.when(ends, F.col("s")).otherwise(0)).alias("_end_sum"),
        F.count(F.lit(1)).alias("observed_seconds"))
    return g.select("deviceid", "sessions", F.timestamp_seconds("_first").alias("first"),
                    F.timestamp_seconds("_last").alias("last"),
                    (F.col("_end_sum") - F.col("_start_sum") + F.col("sessions")).alias("active_seconds"),
                    "observed_seconds")
