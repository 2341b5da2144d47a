"""From chosen pings to delays, statistics and the observed timetable.

The main chain is::

    stored pings -> estimate_speeds -> match_schedule -> flag_bad_gps
    stored pings minus flagged -> estimate_speeds -> match_schedule
        -> midnight rule -> stopped-at rule = stop_delays
    stop_delays -> delay_stats -> attach_delays -> interpolate_delays
        -> adjust_timetable -> publish_variants

Removing a ping changes its successor's speed and may promote another ping
to represent its stop, which is why speeds are computed twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.clocks import seconds_to_clock
from transitlens.functions.geo import planar_distance
from transitlens.functions.timecols import DAY_SECONDS, day_start_seconds, second_of_day, utc_day
from transitlens.functions.units import in_units
from transitlens.operators.timetable import STOP_TIME_COLUMNS, join_coverage
from transitlens.operators.trips import estimate_speeds

log = logging.getLogger(__name__)

MATCH_COLUMNS = ("position_id", "trip_id", "current_stop_sequence", "stop_id", "speed_ms", "arrival_secs",
                 "stop_distance_metres", "stop_dist_metres", "estimated_arrival_time",
                 "estimated_arrival_seconds", "estimated_delay_secs")

STOP_DELAY_COLUMNS = ("position_id", "trip_id", "current_stop_sequence", "timestamp", "current_status",
                      "stop_id", "arrival_secs", "departure_secs", "speed_ms", "stop_dist_metres",
                      "estimated_arrival_time", "estimated_arrival_seconds", "estimated_delay_secs")

STATISTICS = ("mean", "min", "max")


def match_schedule(speeds: DataFrame, prepared: DataFrame) -> DataFrame:
    """Join each chosen ping to its scheduled stop and estimate arrival and delay.

    The join is on trip and stop sequence (no service calendar). Travel time
    is the distance to the stop over the segment speed, rounded to whole
    seconds; the arrival estimate is the ping's second of the UTC day plus
    that, and may pass 86400. Delay is the estimate minus the scheduled
    arrival; positive is late. A NULL or zero speed gives no estimate.
    """
    sched = prepared.select(
        "trip_id", F.col("stop_sequence").alias("current_stop_sequence"), "stop_id", "stop_east", "stop_north",
        "arrival_secs", "departure_secs", "stop_distance_metres")
    m = speeds.join(sched, ["trip_id", "current_stop_sequence"], "inner")
    m = m.withColumn("stop_dist_metres", planar_distance("easting", "northing", "stop_east", "stop_north"))
    travel = F.when(F.col("speed_ms") != 0, F.round(F.try_divide(F.col("stop_dist_metres"), F.col("speed_ms")), 0))
    m = m.withColumn("estimated_arrival_seconds", (second_of_day("timestamp") + travel).cast("double"))
    return m.withColumns({
        "estimated_delay_secs": F.col("estimated_arrival_seconds") - F.col("arrival_secs"),
        "estimated_arrival_time": F.timestamp_seconds(day_start_seconds("timestamp")
                                                      + F.col("estimated_arrival_seconds")),
    })


def bad_gps_rule(speed_limit: float = 35.0, near_metres: float = 1000.0, delay_limit: float = 7200.0,
                 spacing_factor: float = 10.0) -> Column:
    """The first implausibility rule a matched ping breaks, or NULL.

    'speed': faster than ``speed_limit`` m/s while more than ``near_metres``
    from the stop; 'delay': more than ``delay_limit`` seconds early or late;
    'spacing': further from the stop than ``spacing_factor`` times the stop
    spacing. A comparison with NULL does not flag.
    """
    speed = (F.col("speed_ms") > speed_limit) & (F.col("stop_dist_metres") > near_metres)
    delay = F.abs(F.col("estimated_delay_secs")) > delay_limit
    spacing = F.col("stop_dist_metres") > spacing_factor * F.col("stop_distance_metres")
    return (F.when(F.coalesce(speed, F.lit(False)), F.lit("speed"))
            .when(F.coalesce(delay, F.lit(False)), F.lit("delay"))
            .when(F.coalesce(spacing, F.lit(False)), F.lit("spacing")))


def flag_bad_gps(matched: DataFrame, **limits: float) -> DataFrame:
    """The rejected-positions audit table: flagged pings with the rule they broke.

    Speeds of exactly NaN are treated as missing.
    """
    m = matched.withColumn("speed_ms", F.when(~F.isnan("speed_ms"), F.col("speed_ms")))
    return (m.withColumn("rule", bad_gps_rule(**limits)).filter(F.col("rule").isNotNull())
            .select("position_id", "trip_id", "current_stop_sequence", "speed_ms", "stop_dist_metres",
                    "estimated_delay_secs", "rule"))


def wrap_midnight(matched: DataFrame) -> DataFrame:
    """Measure against the scheduled clock modulo a day when that is strictly closer."""
    wrapped = F.col("estimated_arrival_seconds") - F.pmod(F.col("arrival_secs"), F.lit(DAY_SECONDS))
    return matched.withColumn("estimated_delay_secs", F.when(
        F.abs(wrapped) < F.abs(F.col("estimated_delay_secs")), wrapped).otherwise(F.col("estimated_delay_secs")))


def use_stopped_time(matched: DataFrame) -> DataFrame:
    """For a vehicle STOPPED_AT its stop, the ping time is the arrival.

    This overrides the midnight rule and applies even without a speed.
    """
    stopped = F.col("current_status") == "STOPPED_AT"
    sod = second_of_day("timestamp").cast("double")
    return matched.withColumns({
        "estimated_arrival_time": F.when(stopped, F.col("timestamp")).otherwise(F.col("estimated_arrival_time")),
        "estimated_arrival_seconds": F.when(stopped, sod).otherwise(F.col("estimated_arrival_seconds")),
        "estimated_delay_secs": F.when(stopped, sod - F.col("arrival_secs")).otherwise(
            F.col("estimated_delay_secs")),
    })


def fold_to_nearest_day(matched: DataFrame) -> DataFrame:
    """Option: fold every delay into [-43200, 43200) seconds."""
    half = DAY_SECONDS // 2
    return matched.withColumn("estimated_delay_secs",
                              F.pmod(F.col("estimated_delay_secs") + half, F.lit(float(DAY_SECONDS))) - half)


def estimate_delays(stored: DataFrame, prepared: DataFrame, midnight: str = "stopped_overrides",
                    pick: str = "latest", **limits: float) -> dict[str, DataFrame]:
    """The two-pass delay estimate; returns every intermediate table by name.

    ``rejected`` is the first pass's audit table, ``clean_positions`` the
    stored pings without it, ``speeds`` the recomputed speeds and
    ``stop_delays`` the final per-ping estimates. Replacement pings are not
    retested. With the default ``midnight="stopped_overrides"`` the
    stopped-at rule is applied after the midnight correction and wins, so a
    bus stopped just after midnight at a stop scheduled past 24:00 keeps a
    delay near -86400 s; ``midnight="nearest"`` also folds every delay to
    the nearest day as the last step.
    """
    first = match_schedule(estimate_speeds(stored, pick), prepared)
    if midnight == "nearest":
        first = fold_to_nearest_day(first)
    rejected = flag_bad_gps(first, **limits)
    clean = stored.join(rejected.select(F.col("position_id").alias("id")), "id", "left_anti")
    speeds = estimate_speeds(clean, pick)
    second = use_stopped_time(wrap_midnight(match_schedule(speeds, prepared)))
    if midnight == "nearest":
        second = fold_to_nearest_day(second)
    elif midnight != "stopped_overrides":
        raise ValueError(f"midnight must be 'stopped_overrides' or 'nearest', not {midnight!r}")
    return {"first_pass": first, "rejected": rejected, "clean_positions": clean, "speeds": speeds,
            "stop_delays": second.select(*STOP_DELAY_COLUMNS)}


def delay_stats(stop_delays: DataFrame) -> DataFrame:
    """Count, min, max and mean of the non-NULL delays per trip and stop sequence.

    A plain grouped aggregate: partial aggregation runs before the shuffle.
    """
    d = F.col("estimated_delay_secs")
    return stop_delays.groupBy("trip_id", "current_stop_sequence").agg(
        F.count(d).alias("sample_size"), F.min(d).alias("min_estimated_delay_secs"),
        F.max(d).alias("max_estimated_delay_secs"), F.avg(d).alias("mean_estimated_delay_secs"))


def daily_delay_stats(stop_delays: DataFrame) -> DataFrame:
    """Count, sum, min and max of the non-NULL delays per UTC day, trip and stop sequence.

    Unlike a mean, these can be merged: see ``merge_daily_stats``.
    """
    d = F.col("estimated_delay_secs")
    return stop_delays.groupBy(utc_day("timestamp").alias("day"), "trip_id", "current_stop_sequence").agg(
        F.count(d).alias("sample_size"), F.sum(d).alias("sum_delay_secs"), F.min(d).alias("min_delay_secs"),
        F.max(d).alias("max_delay_secs"))


def merge_daily_stats(daily: DataFrame) -> DataFrame:
    """The statistics of ``delay_stats`` over all days of ``daily_delay_stats``."""
    return daily.groupBy("trip_id", "current_stop_sequence").agg(
        F.sum("sample_size").alias("sample_size"), F.min("min_delay_secs").alias("min_estimated_delay_secs"),
        F.max("max_delay_secs").alias("max_estimated_delay_secs"),
        F.try_divide(F.sum("sum_delay_secs"), F.sum("sample_size")).alias("mean_estimated_delay_secs"))


def delay_stats_minutes(stats: DataFrame) -> DataFrame:
    """The statistics in minutes to one decimal, halves away from zero."""
    return stats.select(
        "trip_id", "current_stop_sequence", "sample_size",
        in_units("min_estimated_delay_secs", 60, 1).alias("min_delay_minutes"),
        in_units("max_estimated_delay_secs", 60, 1).alias("max_delay_minutes"),
        in_units("mean_estimated_delay_secs", 60, 1).alias("mean_delay_minutes"))


DELAY_GROUPS = (("all", None), ("positive", ">"), ("negative", "<"), ("zero", "="))


def _group_condition(op: str | None) -> Column:
    d = F.col("estimated_delay_secs")
    return {None: F.lit(True), ">": d > 0, "<": d < 0, "=": d == 0}[op]


def delay_summary(stop_delays: DataFrame) -> DataFrame:
    """Min, max, mean and count for all, positive, negative and zero delays.

    One pass of conditional aggregates, then one row per group, so an empty
    group still gives a row (count 0, NULL statistics).
    """
    d = F.col("estimated_delay_secs")
    rows = stop_delays.filter(d.isNotNull())
    aggs = []
    for name, op in DELAY_GROUPS:
        v = F.when(_group_condition(op), d)
        aggs += [F.min(v).alias(f"{name}_min"), F.max(v).alias(f"{name}_max"), F.avg(v).alias(f"{name}_mean"),
                 F.count(v).alias(f"{name}_n")]
    one = rows.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("group"), F.col(f"{name}_min").alias("min_estimated_delay_secs"),
                        F.col(f"{name}_max").alias("max_estimated_delay_secs"),
                        F.col(f"{name}_mean").alias("mean_estimated_delay_secs"),
                        F.col(f"{name}_n").alias("sample_size")) for name, _ in DELAY_GROUPS]
    return one.select(F.inline(F.array(*structs)))


def union_summaries(stop_delays: DataFrame) -> DataFrame:
    """The same four rows as ``delay_summary``, as a union of labelled aggregates."""
    d = F.col("estimated_delay_secs")
    rows = stop_delays.filter(d.isNotNull())
    out = None
    for name, op in DELAY_GROUPS:
        part = rows.filter(_group_condition(op)).agg(
            F.min(d).alias("min_estimated_delay_secs"), F.max(d).alias("max_estimated_delay_secs"),
            F.avg(d).alias("mean_estimated_delay_secs"), F.count(d).alias("sample_size"))
        part = part.select(F.lit(name).alias("group"), "*")
        out = part if out is None else out.unionByName(part)
    return out


CONTEXT_COLUMNS = ("position_id", "trip_id", "current_stop_sequence", "timestamp", "current_status",
                   "estimated_delay_secs", "prev_time", "delta_time_seconds", "distance_metres", "speed_ms",
                   "stop_dist_metres", "stop_distance_metres")


def delay_context(stop_delays: DataFrame, speeds: DataFrame, prepared: DataFrame) -> DataFrame:
    """Each stop delay with the previous ping's time, gap and distance, and the stop spacing.

    A diagnostic for judging a delay: a long gap or a jump since the previous
    ping explains an odd estimate. One row per stop delay; both joins are on
    unique keys (ping id; trip and stop sequence).
    """
    ctx = speeds.select("position_id", "prev_time", "delta_time_seconds", "distance_metres")
    spacing = prepared.select("trip_id", F.col("stop_sequence").alias("current_stop_sequence"),
                              "stop_distance_metres")
    return (stop_delays.join(ctx, "position_id", "inner")
            .join(spacing, ["trip_id", "current_stop_sequence"], "left")
            .select(*CONTEXT_COLUMNS))


def largest_delays(stop_delays: DataFrame, speeds: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` largest absolute delays with their previous-ping context.

    Sort with a limit plans as a top-k per partition and one merge, never a
    full sort.
    """
    ctx = speeds.select("position_id", "prev_time", "delta_time_seconds", "distance_metres")
    j = stop_delays.join(ctx, "position_id", "inner")
    return (j.orderBy(F.abs("estimated_delay_secs").desc_nulls_last(), "position_id").limit(k)
            .select("position_id", "trip_id", "current_stop_sequence", "timestamp", "prev_time",
                    "delta_time_seconds", in_units("distance_metres", 1000).alias("distance_km"),
                    in_units("stop_dist_metres", 1000).alias("stop_km"),
                    in_units("estimated_delay_secs", 60).alias("delay_minutes")))


ATTACH_COLUMNS = ("trip_id", "stop_sequence", "arrival_secs", "departure_secs", "sample_size",
                  "min_estimated_delay_secs", "max_estimated_delay_secs", "mean_estimated_delay_secs", "dataset")


def attach_delays_full(prepared: DataFrame, stats: DataFrame) -> DataFrame:
    """Full outer join of the schedule and the statistics, keeping every schedule column."""
    left = prepared.withColumn("__in_schedule", F.lit(True))
    right = stats.withColumnRenamed("current_stop_sequence", "stop_sequence").withColumn("__in_avl", F.lit(True))
    j = left.join(right, ["trip_id", "stop_sequence"], "full")
    dataset = (F.when(F.col("__in_schedule").isNotNull() & F.col("__in_avl").isNotNull(), F.lit("both"))
               .when(F.col("__in_schedule").isNotNull(), F.lit("stop_times_only"))
               .otherwise(F.lit("avl_delays_only")))
    return j.withColumn("dataset", dataset).drop("__in_schedule", "__in_avl")


def log_coverage(prepared: DataFrame, stats: DataFrame) -> dict[str, int]:
    """Count matched and unmatched keys of the schedule join and warn on mismatches."""
    stats_keys = stats.withColumnRenamed("current_stop_sequence", "stop_sequence")
    row = join_coverage(prepared, stats_keys, ["trip_id", "stop_sequence"]).first()
    counts = row.asDict() if row else {"both": 0, "left_only": 0, "right_only": 0, "total": 0}
    log.info("schedule join coverage: %s", counts)
    if counts["left_only"] or counts["right_only"]:
        log.warning("%d stop times have no delay statistics and %d statistics have no stop time",
                    counts["left_only"], counts["right_only"])
    return counts


def log_dataset_coverage(attached: DataFrame) -> dict[str, int]:
    """Log how many rows of a labelled schedule join came from each side; warn on mismatches.

    Reads the ``dataset`` label of an already joined (and usually stored)
    table, so it costs one small aggregate instead of a second join.
    """
    counts = {r["dataset"]: int(r["count"]) for r in attached.groupBy("dataset").count().collect()}
    log.info("schedule join coverage: %s", counts)
    if counts.get("stop_times_only") or counts.get("avl_delays_only"):
        log.warning("%d stop times have no delay statistics and %d statistics have no stop time",
                    counts.get("stop_times_only", 0), counts.get("avl_delays_only", 0))
    return counts


def attach_delays(prepared: DataFrame, stats: DataFrame) -> DataFrame:
    """Schedule and statistics side by side, labelled by the side each row came from."""
    return attach_delays_full(prepared, stats).select(*ATTACH_COLUMNS)


def _fill_linear(value: str, position: str, fw: Window, bw: Window) -> Column:
    """Linear by row position between known values; the last value carried forward."""
    v = F.col(value)
    known_pos = F.when(v.isNotNull(), F.col(position))
    prev_v, prev_p = F.last(v, True).over(fw), F.last(known_pos, True).over(fw)
    next_v, next_p = F.last(v, True).over(bw), F.last(known_pos, True).over(bw)
    between = prev_v + (next_v - prev_v) * (F.col(position) - prev_p) / (next_p - prev_p)
    return F.coalesce(v, F.when(next_v.isNotNull(), between), prev_v)


def interpolate_full(attached: DataFrame) -> DataFrame:
    """Fill each statistic along each trip in stop-sequence order.

    Gaps between known values are linear by row position; trailing gaps take
    the last value; leading gaps and trips with no value stay NULL. Both
    directions are running frames over one shuffle by trip.
    """
    order = Window.partitionBy("trip_id").orderBy("stop_sequence")
    df = attached.withColumn("__pos", F.row_number().over(order))
    fw = Window.partitionBy("trip_id").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, 0)
    bw = Window.partitionBy("trip_id").orderBy(F.col("stop_sequence").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({f"{s}_delay": _fill_linear(f"{s}_estimated_delay_secs", "__pos", fw, bw)
                         for s in STATISTICS})
    return df.drop("__pos")


def interpolate_delays(attached: DataFrame) -> DataFrame:
    return interpolate_full(attached).select("trip_id", "stop_sequence", "dataset", "min_delay", "max_delay",
                                             "mean_delay")


def delay_coverage(filled: DataFrame) -> DataFrame:
    """Per statistic, how many stop times still lack a delay, of how many."""
    aggs = []
    for s in STATISTICS:
        aggs.append(F.count_if(F.col(f"{s}_delay").isNull()).alias(s))
    one = filled.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("missing"),
                              F.col("total").alias("total")) for s in STATISTICS])
    return one.select(F.inline(rows)).select(
        "statistic", F.col("missing").cast("long"), F.col("total").cast("long"),
        F.try_divide(F.col("missing").cast("double"), F.col("total")).alias("share"))


ADJUSTED_COLUMNS = (
    "trip_id", "stop_id", "stop_sequence", "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled",
    "timepoint", "stop_direction_name", "mean_arrival_time", "mean_departure_time", "min_arrival_time",
    "min_departure_time", "max_arrival_time", "max_departure_time", "dataset")


def adjust_timetable(filled: DataFrame) -> DataFrame:
    """Every stop time shifted by its filled mean, min and max delay.

    A NULL delay counts as 0; arrival and departure get the same shift and
    times need not increase along a trip. Delay-only rows have no clocks.
    """
    shifted = {}
    for s in STATISTICS:
        delay = F.coalesce(F.col(f"{s}_delay"), F.lit(0.0))
        shifted[f"{s}_arrival_time"] = seconds_to_clock(F.col("arrival_secs") + delay)
        shifted[f"{s}_departure_time"] = seconds_to_clock(F.col("departure_secs") + delay)
    return filled.withColumns(shifted).select(*ADJUSTED_COLUMNS)


PUBLISHED_COLUMNS = ("variant",) + STOP_TIME_COLUMNS


def publish_variants(adjusted: DataFrame) -> DataFrame:
    """One stop-times table per statistic, in the standard column order.

    Rows that exist only on the delay side are not published, so each variant
    has exactly the schedule's rows.
    """
    rows = adjusted.filter(F.col("dataset") != "avl_delays_only")
    variants = F.array(*[F.struct(F.lit(s).alias("variant"), F.col(f"{s}_arrival_time").alias("arrival_time"),
                                  F.col(f"{s}_departure_time").alias("departure_time")) for s in STATISTICS])
    keep = [c for c in STOP_TIME_COLUMNS if c not in ("arrival_time", "departure_time")]
    out = rows.select(*keep, F.inline(variants))
    return out.select(*PUBLISHED_COLUMNS)
