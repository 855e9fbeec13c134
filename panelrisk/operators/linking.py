"""Link incidents to hospital episodes.

An episode links to an incident of the same resident if their facilities match (or either is null) and the
episode was ongoing at the time or started within the lookahead. The two time conditions define one *interval* per
episode, ``[reach_from, reach_to]``: the inclusive range of incident times that it links to.

The number of links per resident can be quadratic, because an open-ended episode matches every later incident.
Links are therefore counted with a sweep line, without materializing the pairs. Only ids whose rows can't be merged
into a single interval fall back to a range join, which is split into bounded buckets and distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.operators.ordering import with_running_totals
from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.session import run_concurrently
from panelrisk.sources.storage import checkpoint
from panelrisk.sources.tables import union_tables

EPISODE_KINDS = ("admission", "transfer")
LOOKAHEAD = timedelta(days=7)
INCIDENTS_PER_LANE = 256

_MICROSECOND = timedelta(microseconds=1)
_WEEK_MICROS = timedelta(days=7) // _MICROSECOND
_OPEN_END_MICROS = 2**62
_INCIDENT_KEYS = ["incident_id", "resident_id"]
_EPISODE_KEYS = ["kind", "episode_id"]
# Each episode is counted in two scopes: the global scope and its facility's scope (unfiled if the facility is null).
_EVERYWHERE, _UNFILED = "all", "unfiled"


def link_episodes(
    reports: DataFrame,
    episodes: DataFrame,
    kinds: Sequence[str] = EPISODE_KINDS,
    lookahead: timedelta = LOOKAHEAD,
) -> DataFrame:
    """Return the distinct ``episode_count`` and ``first_episode_at`` for each incident id and kind with a link.

    All reports of an incident id are combined. An episode with a null id isn't counted but can still be the first.
    """
    spark = reports.sparkSession
    points = build_incident_points(reports)
    reaches = build_episode_intervals(
        episodes.filter(F.col("kind").isin(list(kinds))), lookahead
    )
    summaries = _build_incident_spans(points, lookahead), _merge_episode_intervals(
        reaches
    )
    spans, merged = run_concurrently(
        spark, [partial(checkpoint, summary) for summary in summaries]
    )

    # Merged intervals provide the counts. The original rows are kept without their ids to provide the earliest start.
    intervals = (
        merged.filter("merges")
        .drop("merges")
        .unionByName(reaches.drop("episode_id"), allowMissingColumns=True)
    )
    count_jobs = [
        partial(_sweep_link_counts, spans, intervals, kinds, lookahead),
        partial(
            _count_unmerged_episode_links,
            points,
            reaches,
            merged.filter(~F.col("merges")).select(_EPISODE_KEYS),
        ),
        partial(
            _count_long_span_incident_links,
            points,
            intervals,
            spans.filter("is_drawn_out").select(_INCIDENT_KEYS),
        ),
    ]
    # The three jobs cover disjoint sets of links, so their counts can be summed.
    return (
        reduce(
            DataFrame.unionByName,
            [
                links
                for links in run_concurrently(spark, count_jobs)
                if links is not None
            ],
        )
        .groupBy("incident_id", "kind")
        .agg(
            F.sum("episode_count").alias("episode_count"),
            F.min("first_episode_at").alias("first_episode_at"),
        )
        .filter(F.col("first_episode_at").isNotNull())
    )


def build_incident_points(reports: DataFrame) -> DataFrame:
    """Convert cleaned reports to points on a resident's timeline, with ``at`` in epoch microseconds."""
    return reports.select(
        "incident_id",
        "resident_id",
        F.col("facility_id").alias("incident_facility"),
        calendar.epoch_micros(F.col("incident_at")).alias("at"),
    )


def build_episode_intervals(
    episodes: DataFrame, lookahead: timedelta = LOOKAHEAD
) -> DataFrame:
    """Add each episode's interval bounds, ``reach_from`` and ``reach_to``, in epoch microseconds.

    An episode that ends before it starts still matches incidents within the lookahead before its start.
    """
    start = calendar.epoch_micros(F.col("start_at"))
    end = calendar.epoch_micros(F.col("end_at"))
    return episodes.withColumnRenamed("facility_id", "episode_facility").withColumns(
        {
            "reach_from": start - lookahead // _MICROSECOND,
            "reach_to": F.greatest(start, F.coalesce(end, F.lit(_OPEN_END_MICROS))),
        }
    )


def range_join_pairs(*table_pairs: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Range join incidents to episodes within each ``(points, intervals)`` tuple in ``table_pairs``.

    Each resident-week is salted into buckets of about ``INCIDENTS_PER_LANE`` incidents, and each interval is
    replicated to the buckets of the weeks it overlaps. This spreads skewed keys with little replication of the rest.
    """
    points, reaches = (
        union_tables(dict(enumerate(tables)), "side") for tables in zip(*table_pairs)
    )
    resident_keys = ["side", "resident_id"]
    points = points.distinct().withColumn("week", _week_number("at"))
    bucket_counts = points.groupBy(*resident_keys, "week").agg(
        F.ceil(F.count("*") / INCIDENTS_PER_LANE).alias("lanes")
    )
    salted = join_skewed_lookup(
        points, bucket_counts, [*resident_keys, "week"], "inner"
    )
    salted = salted.withColumn("lane", F.pmod(F.xxhash64("incident_id", "at"), "lanes"))
    replicated = (
        join_skewed_lookup(reaches.distinct(), bucket_counts, resident_keys, "inner")
        .filter(
            F.col("week").between(_week_number("reach_from"), _week_number("reach_to"))
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    # AQE coalesces partitions by input size, so it would run a small join with a large output in a single task.
    join_keys = [*resident_keys, "week", "lane"]
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        df.drop("lanes").repartition(num_partitions, *join_keys)
        for df in (salted, replicated)
    )
    facilities_match = F.coalesce(
        F.col("incident_facility") == F.col("episode_facility"), F.lit(True)
    )
    in_interval = F.col("at").between(F.col("reach_from"), F.col("reach_to"))
    return salted.join(replicated, join_keys).filter(facilities_match & in_interval)


def _count_unmerged_episode_links(
    points: DataFrame, reaches: DataFrame, episode_ids: DataFrame
) -> DataFrame | None:
    """Count links for episodes whose rows can't be merged into one interval. Return None if there are none."""
    if episode_ids.isEmpty():
        return None
    unmerged = checkpoint(
        join_skewed_lookup(reaches, episode_ids, _EPISODE_KEYS, "semi")
    )
    return _count_links_by_range_join(
        join_skewed_lookup(
            points, unmerged.select("resident_id").distinct(), ["resident_id"], "semi"
        ),
        unmerged,
    )


def _count_long_span_incident_links(
    points: DataFrame, reaches: DataFrame, incident_ids: DataFrame
) -> DataFrame | None:
    """Count closed episodes for incidents that span more than the lookahead. Return None if no incident does."""
    if incident_ids.isEmpty():
        return None
    return _count_links_by_range_join(
        join_skewed_lookup(points, incident_ids, _INCIDENT_KEYS, "semi"),
        reaches.filter(~_is_open()),
    )


def _count_links_by_range_join(points: DataFrame, reaches: DataFrame) -> DataFrame:
    """Count links with a range join. The join reads ``points`` three times, so it is checkpointed first."""
    agg_exprs = F.count_distinct("episode_id").alias("episode_count"), F.min(
        "start_at"
    ).alias("first_episode_at")
    return (
        range_join_pairs((checkpoint(points), reaches))
        .groupBy("incident_id", "kind")
        .agg(*agg_exprs)
    )


def _week_number(micros_col: str) -> Column:
    return F.floor(F.try_divide(micros_col, F.lit(_WEEK_MICROS)))


def _is_open() -> Column:
    return F.col("reach_to") == _OPEN_END_MICROS


def _facility_scope(facility_col: str) -> Column:
    return F.concat(F.lit("at "), F.col(facility_col).cast("string"))


def _merge_episode_intervals(reaches: DataFrame) -> DataFrame:
    """Merge each episode id's rows into one interval, setting ``merges`` if it links to exactly the same incidents.

    The interval is defined by the rows with a null facility, or by all rows if they share one facility. Those rows
    must overlap each other and cover the rest, and all rows must belong to the same resident.
    """
    facility = F.col("episode_facility")
    start = F.col("reach_from")
    end = F.col("reach_to")
    no_facility_start = F.when(facility.isNull(), start)
    no_facility_end = F.when(facility.isNull(), end)
    no_facility_covers_all = (F.min(no_facility_start) == F.min(start)) & (
        F.max(no_facility_end) == F.max(end)
    )
    is_single_interval = F.coalesce(
        no_facility_covers_all & (F.max(no_facility_start) <= F.min(no_facility_end)),
        (F.min(facility) == F.max(facility)) & (F.max(start) <= F.min(end)),
    )
    return (
        reaches.filter(F.col("episode_id").isNotNull())
        .groupBy(*_EPISODE_KEYS)
        .agg(
            F.min("resident_id").alias("resident_id"),
            F.when(F.every(facility.isNotNull()), F.min(facility)).alias(
                "episode_facility"
            ),
            F.min(start).alias("reach_from"),
            F.max(end).alias("reach_to"),
            (is_single_interval & (F.min("resident_id") == F.max("resident_id"))).alias(
                "merges"
            ),
        )
    )


def _build_incident_spans(points: DataFrame, lookahead: timedelta) -> DataFrame:
    """Build weighted ``[first_at, last_at]`` spans for each incident and ``scope``.

    An incident's link count is the sum over its spans of the overlapping episodes in scope times ``weight``.
    Reports with a null facility use the global scope. Other reports use their facility's scope and the unfiled
    scope, and add only the links not already counted globally. Every episode interval is at least as long as the
    lookahead, so it can't overlap a span up to that length without containing a report. For longer spans
    (``is_drawn_out``), this holds only for open-ended intervals.
    """
    facility_scope = _facility_scope("incident_facility")
    scopes = F.when(facility_scope.isNull(), F.array(F.lit(_EVERYWHERE))).otherwise(
        F.array(facility_scope, F.lit(_UNFILED))
    )
    incident_window = Window.partitionBy(*_INCIDENT_KEYS)
    is_global = F.col("scope") == _EVERYWHERE
    first, last, global_first, global_last = map(
        F.col, ("first", "last", "anywhere_first", "anywhere_last")
    )

    def build_span(first_at: Column, last_at: Column, weight: int) -> Column:
        return F.struct(
            first_at.alias("first_at"),
            last_at.alias("last_at"),
            F.lit(weight).alias("weight"),
        )

    combined_span = build_span(
        F.least(first, global_first), F.greatest(last, global_last), 1
    )
    overlap_correction = F.when(~is_global, build_span(global_first, global_last, -1))
    adds_links = (
        is_global
        | global_first.isNull()
        | (first < global_first)
        | (last > global_last)
    )
    return (
        points.withColumn("scope", F.explode(scopes))
        .groupBy(*_INCIDENT_KEYS, "scope")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumns(
            {
                "anywhere_first": F.min(F.when(is_global, first)).over(incident_window),
                "anywhere_last": F.max(F.when(is_global, last)).over(incident_window),
                "is_drawn_out": F.max(last).over(incident_window)
                - F.min(first).over(incident_window)
                > lookahead // _MICROSECOND,
            }
        )
        .filter(adds_links)
        .select(
            *_INCIDENT_KEYS,
            "scope",
            "is_drawn_out",
            F.inline(F.array(combined_span, overlap_correction)),
        )
        .filter(F.col("first_at").isNotNull())
    )


def _sweep_link_counts(
    spans: DataFrame, reaches: DataFrame, kinds: Sequence[str], lookahead: timedelta
) -> DataFrame:
    """Compute signed partial link counts per incident with a sweep line in reverse time order.

    The intervals that overlap a span are those that end at or after its start, minus those that start after its
    end. The earliest interval in the first set is the first link, unless it is also in the second set.
    """
    partition_keys = ["resident_id", "scope", "is_drawn_out"]
    event_time = -F.col("backwards")
    episode_id = F.col("episode_id")
    sum_cols = [
        f"{endpoint}_{kind}" for kind in kinds for endpoint in ("ends", "begins")
    ]
    min_cols = [f"start_{kind}" for kind in kinds]

    def build_endpoint_aggs(kind: str) -> list[Column]:
        is_kind = F.col("kind") == kind
        is_end = event_time == F.col("reach_to")
        return [
            F.count(F.when(is_kind & is_end, episode_id)).alias(f"ends_{kind}"),
            F.count(F.when(is_kind & ~is_end, episode_id)).alias(f"begins_{kind}"),
            F.min(F.when(is_kind & is_end, F.col("start_at"))).alias(f"start_{kind}"),
        ]

    def build_link_struct(kind: str) -> Column:
        at_first = event_time == F.col("first_at")
        at_last = event_time == F.col("last_at")
        start = F.col(f"start_{kind}")
        count = F.col(f"ends_{kind}") * at_first.cast("int") - F.col(
            f"begins_{kind}"
        ) * at_last.cast("int")
        is_link = at_first & (
            calendar.epoch_micros(start) - lookahead // _MICROSECOND <= F.col("last_at")
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            (F.col("weight") * count).alias("episode_count"),
            F.when(is_link, start).alias("first_episode_at"),
        )

    scopes = F.array(
        F.lit(_EVERYWHERE),
        F.coalesce(_facility_scope("episode_facility"), F.lit(_UNFILED)),
    )
    endpoints = (
        reaches.withColumn(
            "backwards", F.explode(F.array(-F.col("reach_to"), 1 - F.col("reach_from")))
        )
        .withColumn("scope", F.explode(scopes))
        .withColumn(
            "is_drawn_out",
            F.explode(F.array_distinct(F.array(F.lit(False), _is_open()))),
        )
        .groupBy(*partition_keys, "backwards")
        .agg(*[agg_expr for kind in kinds for agg_expr in build_endpoint_aggs(kind)])
    )
    probes = spans.withColumn(
        "backwards",
        F.explode(F.array_distinct(F.array(-F.col("first_at"), -F.col("last_at")))),
    )

    # Endpoint rows have a null incident id, so they sort before probes with the same timestamp.
    running_totals = with_running_totals(
        endpoints.unionByName(
            probes.withColumns(dict.fromkeys(sum_cols, F.lit(0))),
            allowMissingColumns=True,
        ),
        partition_keys,
        ["backwards", "incident_id"],
        sums={name: name for name in sum_cols},
        minima={name: name for name in min_cols},
    )
    return (
        running_totals.filter(F.col("incident_id").isNotNull())
        .select("incident_id", F.inline(F.array(*map(build_link_struct, kinds))))
        .filter((F.col("episode_count") != 0) | F.col("first_episode_at").isNotNull())
    )
