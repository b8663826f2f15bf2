"""Alert and incident lifecycle analytics from event rows.

Alerts and incidents are not mutable objects here: their state is derived from
lifecycle events.  Each entity's first and latest events, and its latest event
of a given status, are struct minima/maxima in one grouped aggregate, which
Spark combines map-side, so an alert storm on one entity never lands whole in
one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import OPEN_END, exact_minutes, month_start, round_half_up, ts_lit, utc_date
from lakekit.operators.ranking import ranked_top
from lakekit.operators.asof import asof_lookup
from lakekit.operators.scan import ordered_scan

ALERT_SEVERITIES = ["INFO", "WARNING", "ERROR", "CRITICAL"]
# Notification channels per alert severity.
ROUTES = {
    "INFO": ["slack", "teams"],
    "WARNING": ["slack", "teams", "email"],
    "ERROR": ["slack", "teams", "email", "incident"],
    "CRITICAL": ["slack", "teams", "email", "incident"],
}
# Escalation delays in minutes per incident severity; level n is the n-th delay.
ESCALATION_DELAYS = {
    "WARNING": [30],
    "ERROR": [15, 30],
    "CRITICAL": [5, 30, 60],
}


def unique_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: redelivered copies of an event are identical."""
    return events.dropDuplicates(["event_id"])


def _order(*extra: str) -> Column:
    return F.struct("event_time", "event_id", *extra)


def _latest_with_status(status: str, *fields: str) -> Column:
    """The latest event (time, then id) having ``status``, as a struct of ``fields``."""
    return F.max(F.when(F.col("status") == status, F.struct("event_time", "event_id", *fields)))


def entity_first_events(events: DataFrame, entity_type: str) -> DataFrame:
    """Per entity: the attributes of its earliest event and that event's time."""
    firsts = events.where(F.col("entity_type") == entity_type).groupBy("entity_id").agg(
        F.min(_order("pipeline_name", "severity", "title", "message")).alias("first")
    )
    return firsts.select(
        "entity_id",
        F.col("first.pipeline_name").alias("pipeline_name"),
        F.col("first.severity").alias("severity"),
        F.col("first.title").alias("title"),
        F.col("first.message").alias("message"),
        F.col("first.event_time").alias("created_time"),
    )


def alert_state(events: DataFrame) -> DataFrame:
    """Current status of every alert with who set it, acknowledgement and resolution."""
    agg = events.where(F.col("entity_type") == "ALERT").groupBy("entity_id").agg(
        F.min(_order("pipeline_name", "severity", "title")).alias("first"),
        F.max(_order("status", "actor")).alias("last"),
        _latest_with_status("ACKNOWLEDGED", "actor").alias("ack"),
        _latest_with_status("RESOLVED", "note").alias("res"),
    )
    return agg.select(
        F.col("entity_id").alias("alert_id"),
        F.col("first.pipeline_name").alias("pipeline_name"),
        F.col("first.severity").alias("severity"),
        F.col("first.title").alias("title"),
        F.col("first.event_time").alias("created_time"),
        F.col("last.status").alias("status"),
        F.col("last.actor").alias("status_by"),
        F.col("last.event_time").alias("status_time"),
        F.col("ack.actor").alias("acknowledged_by"),
        F.col("ack.event_time").alias("acknowledged_time"),
        F.col("res.event_time").alias("resolved_time"),
        F.col("res.note").alias("resolution"),
        F.coalesce(F.col("last.status") != "RESOLVED", F.lit(True)).alias("is_active"),
    )


def _key_cols() -> list[str]:
    return ["pipeline_name", "title", "severity"]


def alert_dedupe(alerts: DataFrame) -> DataFrame:
    """First alert per (pipeline, title, severity) is PROCESSED, later ones DUPLICATE.

    The first of each key is a grouped minimum joined back NULL-safely; no
    window has to hold an alert storm in one partition.
    """
    keys = _key_cols()
    firsts = alerts.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.min(F.struct("created_time", "entity_id")).alias("_first")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = alerts.join(firsts, cond, "left")
    is_first = F.col("_first.entity_id") == F.col("entity_id")
    return joined.select(
        F.col("entity_id").alias("alert_id"),
        "pipeline_name", "title", "severity", "created_time",
        F.when(is_first, "PROCESSED").otherwise("DUPLICATE").alias("dedupe_status"),
    )


def alert_window_dedupe(alerts: DataFrame, window_minutes: int = 20) -> DataFrame:
    """Keep an alert unless another of its key fired within the previous window.

    In (created_time, id) order the nearest earlier alert of the key is the
    only one that needs checking: if any earlier alert falls in the window,
    the nearest does too.  So one ``lag`` per key replaces a pairwise join,
    computed by a balanced ordered scan so an alert storm is not one task.
    """
    alerts = ordered_scan(
        alerts, _key_cols(), ["created_time", "entity_id"], [("_prev_time", "lag", F.col("created_time"))]
    )
    prev = F.col("_prev_time")
    window_start = F.col("created_time") - F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    dropped = prev.isNotNull() & (prev >= window_start)
    return alerts.withColumn("_dropped", dropped).where(~F.col("_dropped")).select(
        F.col("entity_id").alias("alert_id"), "pipeline_name", "title", "severity", "created_time"
    )


def alert_routing(alerts: DataFrame) -> DataFrame:
    """Outbox rows: REJECTED invalid alerts, SUPPRESSED duplicates, QUEUED per channel."""
    valid = (
        F.col("pipeline_name").isNotNull()
        & F.col("severity").isNotNull()
        & F.col("title").isNotNull()
        & F.col("message").isNotNull()
        & F.col("severity").isin(*ALERT_SEVERITIES)
    )
    rejected = alerts.where(~valid).select(
        F.col("entity_id").alias("alert_id"), "severity", F.lit(None).cast("string").alias("channel"),
        F.lit("REJECTED").alias("status"),
    )
    deduped = alert_dedupe(alerts.where(valid))
    suppressed = deduped.where(F.col("dedupe_status") == "DUPLICATE").select(
        "alert_id", "severity", F.lit(None).cast("string").alias("channel"), F.lit("SUPPRESSED").alias("status")
    )
    channels = F.lit(None).cast("array<string>")
    for severity, names in ROUTES.items():
        channels = F.when(F.col("severity") == severity, F.array(*[F.lit(n) for n in names])).otherwise(channels)
    queued = deduped.where(F.col("dedupe_status") == "PROCESSED").select(
        "alert_id", "severity", F.explode(channels).alias("channel"), F.lit("QUEUED").alias("status")
    )
    return rejected.unionByName(suppressed).unionByName(queued)


def alert_statistics(state: DataFrame, by: list[Column] | None = None) -> DataFrame:
    """Counts by severity (NULL as UNKNOWN) and mean minutes to resolve."""
    group = by or [F.coalesce(F.col("severity"), F.lit("UNKNOWN")).alias("severity")]
    resolved = F.col("status") == "RESOLVED"
    minutes = F.when(resolved, exact_minutes("created_time", "resolved_time"))
    agg = state.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("is_active")).alias("active_alerts"),
        F.count_if(F.col("status") == "ACKNOWLEDGED").alias("acknowledged_alerts"),
        F.count_if(resolved).alias("resolved_alerts"),
        F.sum(minutes).alias("_sum"),
        F.count(minutes).alias("_n"),
    )
    mean = F.when(F.col("_n") > 0, round_half_up(F.col("_sum") / F.col("_n").cast("decimal(20,0)"), 2, 12))
    return agg.select(
        *[c for c in agg.columns if not c.startswith("_")],
        F.coalesce(mean, F.lit(0).cast("decimal(12,2)")).alias("avg_resolution_minutes"),
    )


def incident_state(events: DataFrame) -> DataFrame:
    """Current state of every incident: status, assignee, root cause and timestamps."""
    agg = events.where(F.col("entity_type") == "INCIDENT").groupBy("entity_id").agg(
        F.min(_order("pipeline_name", "severity", "title")).alias("first"),
        F.max(_order("status")).alias("last"),
        _latest_with_status("ASSIGNED", "actor").alias("assigned"),
        _latest_with_status("RESOLVED").alias("resolved"),
        _latest_with_status("CLOSED").alias("closed"),
        F.max(F.when(F.col("root_cause").isNotNull(), _order("root_cause"))).alias("cause"),
        F.min(F.when(F.col("status").isin("RESOLVED", "CLOSED"), F.col("event_time"))).alias("ended_time"),
    )
    return agg.select(
        F.col("entity_id").alias("incident_id"),
        F.col("first.pipeline_name").alias("pipeline_name"),
        F.col("first.severity").alias("severity"),
        F.col("first.title").alias("title"),
        F.col("first.event_time").alias("created_time"),
        F.col("last.status").alias("status"),
        F.col("assigned.actor").alias("assignee"),
        F.col("resolved.event_time").alias("resolved_time"),
        F.col("closed.event_time").alias("closed_time"),
        F.col("cause.root_cause").alias("root_cause"),
        F.coalesce(~F.col("last.status").isin("RESOLVED", "CLOSED"), F.lit(True)).alias("is_active"),
        "ended_time",
    )


INCIDENT_STATE_COLUMNS = [
    "incident_id", "pipeline_name", "severity", "title", "created_time", "status", "assignee",
    "resolved_time", "closed_time", "root_cause", "is_active",
]


def incident_duplicates(incidents: DataFrame) -> DataFrame:
    """Match each incident to the earliest earlier same-title incident still active when it opened.

    Per title, in (created, id) order, incident j is the answer exactly for
    opening times in ``[max(c_j, M_j), e_j)`` where ``M_j`` is the latest end
    of all earlier incidents (an open one counts as never ending): earlier
    incidents cover everything before ``M_j``.  These ranges are disjoint and
    ordered, so each incident needs an as-of lookup of the last range start at
    or before its opening time, done with one ordered window per title instead
    of a join of all incident pairs; the scans are balanced ordered scans, so
    a title shared by most incidents is spread over many tasks.
    """
    never = ts_lit(OPEN_END)
    inc = incidents.select(
        "incident_id", "title", "created_time", F.coalesce("ended_time", never).alias("_end")
    )
    titled = inc.where(F.col("title").isNotNull())
    with_earlier = ordered_scan(
        titled, ["title"], ["created_time", "incident_id"], [("_earlier_end", "max_before", F.col("_end"))]
    )
    starts = with_earlier.withColumn(
        "_from", F.greatest(F.col("created_time"), F.coalesce(F.col("_earlier_end"), F.col("created_time")))
    )
    range_type = F.struct(
        F.col("incident_id").alias("id"), F.col("created_time").alias("c"), F.col("_end").alias("e")
    )
    markers = starts.select(
        "title", F.col("_from").alias("_t"), F.lit(0).alias("_kind"), "created_time", "incident_id",
        range_type.alias("_m"), F.lit(None).cast("string").alias("_q"),
    )
    queries = titled.select(
        "title", F.col("created_time").alias("_t"), F.lit(1).alias("_kind"), "created_time", "incident_id",
        F.lit(None).cast(markers.schema["_m"].dataType).alias("_m"), F.col("incident_id").alias("_q"),
    )
    looked = ordered_scan(
        markers.unionByName(queries), ["title"], ["_t", "_kind", "created_time", "incident_id"],
        [("_hit", "last_nonnull", F.col("_m"))],
    ).where(F.col("_kind") == 1)
    hit = F.col("_hit")
    valid = hit.isNotNull() & (hit["c"] < F.col("created_time")) & (hit["e"] > F.col("created_time"))
    found = looked.select(F.col("_q").alias("incident_id"), F.when(valid, hit["id"]).alias("duplicate_of"))
    return inc.join(found, "incident_id", "left").select("incident_id", "title", "created_time", "duplicate_of")


def incident_escalation(incidents: DataFrame, as_of: datetime | str, history: DataFrame | None = None,
                        delays: dict[str, list[int]] | None = None) -> DataFrame:
    """Highest escalation level due for each active incident at ``as_of``.

    Levels already in ``history`` (incident_id, escalation_level) are not
    recorded again, so a rerun adds nothing.
    """
    delays = delays or ESCALATION_DELAYS
    active = incidents.where(F.col("is_active"))
    age = F.floor(
        (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("created_time"))) / F.lit(60_000_000)
    ).cast("bigint")
    sev = F.upper(F.trim(F.col("severity")))
    level = F.lit(None).cast("int")
    for severity, steps in delays.items():
        reached = F.lit(None).cast("int")
        for n, delay in enumerate(steps, start=1):
            reached = F.when(F.col("age_minutes") >= delay, F.lit(n)).otherwise(reached)
        level = F.when(sev == severity, reached).otherwise(level)
    due = active.select("incident_id", "severity", age.alias("age_minutes")).withColumn(
        "escalation_level", level
    ).where(F.col("escalation_level").isNotNull())
    if history is not None:
        due = due.join(history.select("incident_id", "escalation_level"), ["incident_id", "escalation_level"], "left_anti")
    return due


def escalation_statistics(history: DataFrame) -> DataFrame:
    lvl = F.col("escalation_level")
    return history.agg(
        F.count(F.lit(1)).alias("total_escalations"),
        F.count_if(lvl == 1).alias("level_1"),
        F.count_if(lvl == 2).alias("level_2"),
        F.count_if(lvl == 3).alias("level_3"),
    )


def incident_distribution(incidents: DataFrame) -> DataFrame:
    """Incident counts by severity, status and root cause, with defaults for missing values."""
    dims = F.array(
        F.struct(F.lit("severity").alias("dimension"), F.coalesce("severity", F.lit("LOW")).alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.coalesce("status", F.lit("OPEN")).alias("value")),
        F.struct(F.lit("root_cause").alias("dimension"), F.coalesce("root_cause", F.lit("UNKNOWN")).alias("value")),
    )
    return incidents.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("incidents"))


def incident_summary(incidents: DataFrame) -> DataFrame:
    """Monthly totals, open count, MTTR over resolved incidents, status and issues."""
    resolved = F.col("status") == "RESOLVED"
    minutes = F.when(resolved, F.coalesce(exact_minutes("created_time", "resolved_time"), F.lit(0)))
    agg = incidents.groupBy(month_start(utc_date("created_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(F.col("status") == "OPEN").alias("open_incidents"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_incidents"),
        F.sum(minutes).alias("_sum"),
        F.count(minutes).alias("_n"),
    )
    mttr = F.coalesce(
        F.when(F.col("_n") > 0, round_half_up(F.col("_sum") / F.col("_n").cast("decimal(20,0)"), 2, 12)),
        F.lit(0).cast("decimal(12,2)"),
    )
    out = agg.select("month", "total_incidents", "open_incidents", "critical_incidents", mttr.alias("mttr_minutes"))
    return out.select(
        "*",
        F.when(F.col("critical_incidents") > 0, "CRITICAL").when(F.col("open_incidents") > 5, "WARNING")
        .otherwise("STABLE").alias("overall_status"),
        F.array_compact(
            F.array(
                F.when(F.col("mttr_minutes") > 20, F.lit("HIGH_MTTR")),
                F.when(F.col("critical_incidents") > 0, F.lit("CRITICAL_PRESENT")),
                F.when(F.col("total_incidents") > 10, F.lit("HIGH_VOLUME")),
            )
        ).alias("issues"),
    )


def top_recurring_incidents(incidents: DataFrame, k: int = 5) -> DataFrame:
    counts = incidents.where(F.col("pipeline_name").isNotNull()).groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return ranked_top(counts, [F.col("incidents").desc(), F.col("pipeline_name").asc()], k).select(
        "rank", "pipeline_name", "incidents"
    )


def archive_split(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every alert and incident tagged LIVE or ARCHIVED by its terminal status."""
    a = alerts.select(
        F.lit("ALERT").alias("entity_type"), F.col("alert_id").alias("entity_id"), "status",
        F.when(F.col("status") == "RESOLVED", "ARCHIVED").otherwise("LIVE").alias("archive_state"),
    )
    i = incidents.select(
        F.lit("INCIDENT").alias("entity_type"), F.col("incident_id").alias("entity_id"), "status",
        F.when(F.col("status") == "CLOSED", "ARCHIVED").otherwise("LIVE").alias("archive_state"),
    )
    return a.unionByName(i)


def root_causes(incidents: DataFrame, alerts: DataFrame, failed_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per incident the alert that detected it, the failed run behind it, cause, impact and resolution.

    Both are the latest of the same pipeline in the 24 hours up to the incident; equal
    times go to the smallest id.  ``incidents`` and ``alerts`` are current states,
    ``failed_runs`` has run_id, pipeline_name and start_time.
    """
    recent = F.col("_version.at") >= F.col("created_time") - F.expr("INTERVAL 24 HOURS")
    found = incidents
    for rows, key, time, name in ((alerts, "alert_id", "created_time", "detected_by"), (failed_runs, "run_id", "start_time", "failed_run_id")):
        versions = rows.groupBy("pipeline_name", F.col(time).alias("at")).agg(F.min(key).alias("first_id"))
        found = asof_lookup(
            found, versions, "pipeline_name", "created_time", "pipeline_name", "at", ["at", "first_id"], valid=recent
        ).withColumn(name, F.col("_version.first_id")).drop("_version")
    notes = events.where((F.col("entity_type") == "INCIDENT") & (F.col("status") == "RESOLVED")).groupBy(
        F.col("entity_id").alias("_id")
    ).agg(F.max(F.struct("event_time", "event_id", "note"))["note"].alias("resolution"))
    minutes = round_half_up(exact_minutes("created_time", "resolved_time"), 2, 18)
    return found.join(notes, F.col("incident_id") == F.col("_id"), "left").select(
        "incident_id", "pipeline_name", "created_time", F.col("title").alias("issue"), "detected_by", "failed_run_id",
        F.coalesce("root_cause", F.lit("UNKNOWN")).alias("root_cause"), minutes.alias("impact_minutes"), "resolution",
    )
