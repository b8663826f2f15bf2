"""Run, SLA and health analytics over the pipeline run history.

The monitor reports one row per run, sometimes more than once.  ``clean_runs``
collapses repeated reports and derives exact durations; every report below
starts from it.  Per-run task checks use array functions on the run's own
task list, so they need no explode and no shuffle; per-pipeline and per-day
reports are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import (
    MICROS_PER_MINUTE,
    exact_decimal,
    exact_minutes,
    month_start,
    percent,
    round_double,
    round_half_up,
    utc_date,
)
from lakekit.operators.dedupe import pick_one_per_key
from lakekit.operators.ranking import ranked_top
from lakekit.operators.scan import ordered_scan

SUCCESS, FAILED_STATUS = "SUCCESS", "FAILED"


def clean_runs(runs: DataFrame) -> DataFrame:
    """One row per run: repeated reports collapse to their smallest copy.

    Adds ``status`` normalized (trimmed, upper-case, NULL as UNKNOWN),
    ``duration_exact`` (exact minutes) and ``duration_micros``.
    """
    one = pick_one_per_key(runs, ["run_id"])
    return one.withColumns(
        {
            "status": F.coalesce(F.upper(F.trim("status")), F.lit("UNKNOWN")),
            "duration_exact": exact_minutes("start_time", "end_time"),
            "duration_micros": F.unix_micros("end_time") - F.unix_micros("start_time"),
        }
    )


def _rate(numerator: Column, read: Column) -> Column:
    """``numerator / read x 100`` rounded to 2 places, 0 when nothing was read."""
    r = F.coalesce(read, F.lit(0)).cast("decimal(20,0)")
    value = numerator.cast("decimal(21,0)") * F.lit(100) / r
    return F.when(r == 0, F.lit(0).cast("decimal(12,2)")).otherwise(round_half_up(value, 2, 12))


def success_rate() -> Column:
    read = F.coalesce(F.col("records_read"), F.lit(0))
    return _rate(read - F.coalesce(F.col("records_failed"), F.lit(0)), F.col("records_read"))


def quality_score() -> Column:
    read = F.coalesce(F.col("records_read"), F.lit(0))
    bad = F.coalesce(F.col("duplicate_records"), F.lit(0)) + F.coalesce(F.col("validation_failures"), F.lit(0))
    return _rate(read - bad, F.col("records_read"))


def run_metrics(runs: DataFrame) -> DataFrame:
    """Per run: duration, success rate and quality score from record counts."""
    return runs.select(
        "run_id",
        "pipeline_name",
        "status",
        "start_time",
        round_half_up("duration_exact", 2, 12).alias("duration_minutes"),
        "records_read",
        success_rate().alias("success_rate"),
        quality_score().alias("quality_score"),
    )


def metric_series(runs: DataFrame) -> DataFrame:
    """Long-form metric points (run and task level) for a metrics store."""
    metric_time = F.coalesce("end_time", "start_time")

    def count(c: str) -> Column:
        return F.col(c).cast("double")

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))

    points = [
        ("PipelineDuration", round_double(round_half_up("duration_exact", 2, 12)), "Minutes"),
        ("RecordsRead", count("records_read"), "Count"),
        ("RecordsWritten", count("records_written"), "Count"),
        ("RecordsFailed", count("records_failed"), "Count"),
        ("ValidationFailure", count("validation_failures"), "Count"),
        ("SuccessRate", success_rate().cast("double"), "Percent"),
        ("QualityScore", quality_score().cast("double"), "Percent"),
        ("PipelineSuccess", flag(F.col("status") == SUCCESS), "Count"),
        ("PipelineFailure", flag(F.col("status") == FAILED_STATUS), "Count"),
        ("SLABreach", flag(F.coalesce(F.col("duration_exact") > F.col("sla_minutes"), F.lit(False))), "Count"),
        ("RecordsProcessed", count("records_written"), "Count"),
    ]
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("metric_name"), value.alias("metric_value"), F.lit(unit).alias("unit"))
            for name, value, unit in points
        ]
    )
    run_points = runs.select(
        "run_id",
        F.col("pipeline_name").alias("dimension"),
        metric_time.alias("metric_time"),
        F.inline(F.filter(entries, lambda e: e["metric_value"].isNotNull())),
    )
    task_points = runs.select(
        "run_id", "pipeline_name", metric_time.alias("metric_time"), F.explode("tasks").alias("t")
    ).where(F.col("t.duration_minutes").isNotNull()).select(
        "run_id",
        F.lit("TaskDuration").alias("metric_name"),
        F.concat("pipeline_name", F.lit("/"), F.col("t.task_name")).alias("dimension"),
        round_double("t.duration_minutes").alias("metric_value"),
        F.lit("Minutes").alias("unit"),
        "metric_time",
    )
    return run_points.select(
        "run_id", "metric_name", "dimension", "metric_value", "unit", "metric_time"
    ).unionByName(task_points)


def _task_state(t: Column) -> Column:
    return (
        F.when(t["duration_minutes"].isNull() | t["sla_minutes"].isNull(), F.lit("UNKNOWN"))
        .when(t["duration_minutes"] <= t["sla_minutes"], F.lit("PASSED"))
        .otherwise(F.lit("BREACHED"))
    )


def task_sla(runs: DataFrame) -> DataFrame:
    """Every task of every run against its own SLA."""
    return runs.select("run_id", "pipeline_name", F.posexplode("tasks").alias("pos", "t")).select(
        "run_id",
        "pipeline_name",
        (F.col("pos") + 1).cast("int").alias("task_position"),
        F.col("t.task_name").alias("task_name"),
        F.col("t.duration_minutes").alias("duration_minutes"),
        F.col("t.sla_minutes").alias("sla_minutes"),
        _task_state(F.col("t")).alias("sla_status"),
    )


def _breached_tasks(tasks: Column) -> Column:
    return F.array_sort(F.transform(F.filter(tasks, lambda t: _task_state(t) == "BREACHED"), lambda t: t["task_name"]))


def run_sla(runs: DataFrame) -> DataFrame:
    """Per run: its own SLA status, share of tasks within SLA, breached task names."""
    tasks = F.coalesce(F.col("tasks"), F.array().cast(runs.schema["tasks"].dataType))
    total = F.size(tasks).cast("bigint")
    passed = F.size(F.filter(tasks, lambda t: _task_state(t) == "PASSED")).cast("bigint")
    breached = _breached_tasks(tasks)
    status = (
        F.when(F.col("duration_exact").isNull() | F.col("sla_minutes").isNull(), F.lit("UNKNOWN"))
        .when(F.col("duration_exact") <= F.col("sla_minutes"), F.lit("MET"))
        .otherwise(F.lit("BREACHED"))
    )
    return runs.select(
        "run_id",
        "pipeline_name",
        status.alias("run_sla_status"),
        total.alias("tasks_total"),
        passed.alias("tasks_passed"),
        percent(passed, total, 2, 7).alias("task_pass_percentage"),
        breached.alias("breached_tasks"),
    )


def weighted_health(runs: DataFrame) -> DataFrame:
    """Weighted health score, status, risk and issue codes per run."""
    sr = success_rate()
    qs = quality_score()
    validation = F.coalesce(exact_decimal("validation_percentage"), F.lit(0).cast("decimal(28,10)"))
    sla_met = ~F.coalesce(F.col("duration_exact") > F.col("sla_minutes"), F.lit(False))
    score = (
        F.round(F.lit(0.5).cast("decimal(2,1)") * sr, 2)
        + F.when(sla_met, F.lit(20)).otherwise(F.lit(0))
        + F.round(F.lit(0.2).cast("decimal(2,1)") * validation, 2)
        + F.round(F.lit(0.1).cast("decimal(2,1)") * qs, 2)
    )
    with_score = runs.select(
        "run_id", "pipeline_name", "start_time",
        round_half_up(score, 2, 12).alias("health_score"),
        sr.alias("_sr"), qs.alias("_qs"), validation.alias("_val"), sla_met.alias("_met"),
    )
    hs = F.col("health_score")
    issues = F.array_compact(
        F.array(
            F.when(F.col("_sr") < 99, F.lit("LOW_SUCCESS_RATE")),
            F.when(~F.col("_met"), F.lit("SLA_MISSED")),
            F.when(F.col("_val") < 98, F.lit("LOW_VALIDATION")),
            F.when(F.col("_qs") < 98, F.lit("LOW_QUALITY")),
        )
    )
    return with_score.select(
        "run_id", "pipeline_name", "start_time", "health_score",
        F.when(hs >= 90, "HEALTHY").when(hs >= 75, "WARNING").otherwise("CRITICAL").alias("health_status"),
        F.when(hs >= 95, "LOW").when(hs >= 80, "MEDIUM").otherwise("HIGH").alias("risk_level"),
        issues.alias("issues"),
    )


def health_trend(scores: DataFrame) -> DataFrame:
    """Change of each run's health score from the previous run of its pipeline.

    The previous run comes from a balanced ordered scan, so one pipeline with
    most of the runs is still spread over many tasks.
    """
    scanned = ordered_scan(
        scores, ["pipeline_name"], ["start_time", "run_id"], [("_prev", "lag", F.col("health_score"))]
    )
    change = F.col("health_score") - F.col("_prev")
    return scanned.select(
        "run_id", "pipeline_name", "start_time", "health_score",
        change.cast("decimal(12,2)").alias("score_change"),
    ).withColumn(
        "trend",
        F.when(F.col("score_change") > 0, "IMPROVING")
        .when(F.col("score_change") < 0, "DECLINING")
        .when(F.col("score_change") == 0, "STABLE"),
    )


def _minutes_from_micros(micros: Column) -> Column:
    return round_half_up(micros.cast("decimal(38,0)") / F.lit(MICROS_PER_MINUTE).cast("decimal(9,0)"), 2, 12)


def run_statistics(runs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Run counts, success and failure rates, availability and runtime range per group."""
    by = by or ["pipeline_name"]
    agg = runs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_runs"),
        F.count_if(F.col("status") == FAILED_STATUS).alias("failed_runs"),
        F.min("duration_micros").alias("_min"),
        F.max("duration_micros").alias("_max"),
        F.sum("duration_micros").alias("_sum"),
        F.count("duration_micros").alias("_n"),
    )
    zero = F.lit(0).cast("decimal(12,2)")
    return agg.select(
        *by,
        "total_runs",
        "successful_runs",
        "failed_runs",
        (F.col("total_runs") - F.col("successful_runs") - F.col("failed_runs")).alias("other_runs"),
        percent("successful_runs", "total_runs", 2, 7).alias("success_rate"),
        percent("failed_runs", "total_runs", 2, 7).alias("failure_rate"),
        percent("successful_runs", "total_runs", 2, 7).alias("availability"),
        F.coalesce(_minutes_from_micros(F.col("_min")), zero).alias("min_runtime_minutes"),
        F.coalesce(_minutes_from_micros(F.col("_max")), zero).alias("max_runtime_minutes"),
        F.coalesce(
            round_half_up(
                F.col("_sum").cast("decimal(38,0)")
                / (F.col("_n").cast("decimal(20,0)") * F.lit(MICROS_PER_MINUTE).cast("decimal(9,0)")),
                2, 12,
            ),
            zero,
        ).alias("avg_runtime_minutes"),
    )


def top_failed_pipelines(runs: DataFrame) -> DataFrame:
    """Pipelines ranked by failed runs (descending, then name), with no limit."""
    failed = runs.where(F.col("status") == FAILED_STATUS).groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("failed_runs")
    )
    return ranked_top(failed, [F.col("failed_runs").desc(), F.col("pipeline_name").asc()], None).select(
        "rank", "pipeline_name", "failed_runs"
    )


def _exact_mean(c: str) -> Column:
    total = F.sum(exact_decimal(c))
    n = F.count(c)
    return F.when(n == 0, F.lit(0).cast("decimal(12,2)")).otherwise(
        round_half_up(total / n.cast("decimal(20,0)"), 2, 12)
    )


def mttr_mtta(runs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean minutes to recover and to acknowledge over the non-NULL values."""
    by = by or ["pipeline_name"]
    return runs.groupBy(*by).agg(
        F.count("recovery_minutes").alias("recoveries"),
        _exact_mean("recovery_minutes").alias("mttr_minutes"),
        F.count("acknowledgement_minutes").alias("acknowledgements"),
        _exact_mean("acknowledgement_minutes").alias("mtta_minutes"),
    )


def penalty_health(runs: DataFrame, default_sla: float = 60.0) -> DataFrame:
    """Penalty health per pipeline and UTC day from failures, retries and the last run's SLA."""
    last = F.max_by(
        F.struct("duration_exact", "sla_minutes"), F.struct("start_time", "run_id")
    )
    daily = runs.groupBy("pipeline_name", utc_date("start_time").alias("run_date")).agg(
        F.count_if(F.col("status") == FAILED_STATUS).alias("failure_count"),
        F.coalesce(F.sum("retry_count"), F.lit(0)).cast("bigint").alias("retry_count"),
        last.alias("_last"),
    )
    runtime = F.col("_last.duration_exact")
    sla = F.coalesce(F.col("_last.sla_minutes"), F.lit(default_sla))
    met = F.coalesce(runtime <= sla, F.lit(True))
    score = F.greatest(
        F.lit(0),
        F.lit(100) - F.col("failure_count") * 10 - F.col("retry_count") * 5 - F.when(met, 0).otherwise(20),
    ).cast("int")
    out = daily.select(
        "pipeline_name", "run_date", "failure_count", "retry_count",
        round_half_up(runtime, 2, 12).alias("runtime_minutes"),
        sla.alias("sla_minutes"),
        score.alias("health_score"),
        met.alias("_met"),
    )
    hs = F.col("health_score")
    return out.select(
        "pipeline_name", "run_date", "failure_count", "retry_count", "runtime_minutes", "sla_minutes",
        "health_score",
        F.when(hs >= 90, "HEALTHY").when(hs >= 75, "GOOD").when(hs >= 60, "WARNING").otherwise("CRITICAL")
        .alias("health_category"),
        F.when(F.col("_met"), "WITHIN_SLA").otherwise("SLA_BREACHED").alias("sla_status"),
        F.when(F.col("retry_count") >= 3, "HIGH").otherwise("NORMAL").alias("retry_level"),
    )


def platform_health(pipelines: DataFrame, by: Column | None = None) -> DataFrame:
    """Mean penalty score and the count in each health category per period."""
    period = by if by is not None else month_start("run_date").alias("month")
    cat = F.col("health_category")
    return pipelines.groupBy(period).agg(
        F.count(F.lit(1)).alias("total"),
        round_half_up(F.sum("health_score").cast("decimal(20,0)") / F.count(F.lit(1)).cast("decimal(20,0)"), 2, 7)
        .alias("average_score"),
        F.count_if(cat == "HEALTHY").alias("healthy"),
        F.count_if(cat == "GOOD").alias("good"),
        F.count_if(cat == "WARNING").alias("warning"),
        F.count_if(cat == "CRITICAL").alias("critical"),
    )


def top_unhealthy(pipelines: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("health_score").asc(), F.col("pipeline_name").asc(), F.col("run_date").asc()]
    return ranked_top(pipelines, order, k).select("rank", "pipeline_name", "run_date", "health_score", "health_category")


def _strict_sla_met() -> Column:
    d, s = F.col("duration_exact"), F.col("sla_minutes")
    return d.isNotNull() & s.isNotNull() & (d <= s)


def _delay() -> Column:
    return F.col("duration_exact") - exact_decimal("sla_minutes")


def sla_compliance(runs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """SLA compliance, breach count, mean breach delay, rating and issues per group."""
    by = by or ["pipeline_name"]
    met = _strict_sla_met()
    known_breach = F.col("duration_exact").isNotNull() & F.col("sla_minutes").isNotNull() & ~met
    agg = runs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(~met).alias("breaches"),
        F.count_if(met).alias("_met"),
        F.sum(F.when(known_breach, _delay())).alias("_delay_sum"),
        F.count_if(known_breach).alias("_delay_n"),
    )
    compliance = percent("_met", "total_runs", 2, 7)
    delay = F.when(F.col("_delay_n") == 0, F.lit(0).cast("decimal(12,2)")).otherwise(
        round_half_up(F.col("_delay_sum") / F.col("_delay_n").cast("decimal(20,0)"), 2, 12)
    )
    out = agg.select(*by, "total_runs", "breaches", compliance.alias("compliance"), delay.alias("average_delay"))
    c = F.col("compliance")
    return out.select(
        "*",
        F.when(c >= 99, "EXCELLENT").when(c >= 95, "GOOD").when(c >= 90, "WARNING").otherwise("CRITICAL")
        .alias("rating"),
        F.array_compact(
            F.array(
                F.when(c < 95, F.lit("LOW_COMPLIANCE")),
                F.when(F.col("average_delay") > 20, F.lit("HIGH_DELAY")),
                F.when(F.col("breaches") > 10, F.lit("MANY_BREACHES")),
            )
        ).alias("issues"),
    )


def sla_delay_buckets(runs: DataFrame) -> DataFrame:
    """Runs per SLA delay bucket over all runs; the four buckets are always present."""
    raw = _delay()
    delay = F.when(raw.isNotNull() & (raw > 0), raw).otherwise(F.lit(0))
    agg = runs.agg(
        F.count_if(delay <= 15).alias("b1"),
        F.count_if((delay > 15) & (delay <= 30)).alias("b2"),
        F.count_if((delay > 30) & (delay <= 60)).alias("b3"),
        F.count_if(delay > 60).alias("b4"),
    )
    labels = [("0-15", "b1"), ("15-30", "b2"), ("30-60", "b3"), ("60+", "b4")]
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(l).alias("bucket"), F.col(c).alias("runs")) for l, c in labels]))
    )


def top_sla_violators(runs: DataFrame, k: int = 5) -> DataFrame:
    breaches = runs.where(
        F.col("duration_exact").isNotNull() & F.col("sla_minutes").isNotNull()
        & (F.col("duration_exact") > F.col("sla_minutes"))
    ).withColumn("_delay", _delay())
    top = ranked_top(breaches, [F.col("_delay").desc(), F.col("run_id").asc()], k)
    return top.select("rank", "run_id", "pipeline_name", round_half_up("_delay", 2, 12).alias("delay_minutes"))


def operations_kpis(runs: DataFrame, health: DataFrame, events: DataFrame) -> DataFrame:
    """Daily KPIs: run volumes and outcomes, health, SLA compliance, incidents and alerts."""
    scored = runs.join(health.select("run_id", "health_score"), "run_id", "left")
    run_days = scored.groupBy(utc_date("start_time").alias("day")).agg(
        F.coalesce(F.sum("records_read"), F.lit(0)).cast("bigint").alias("records_read"),
        F.coalesce(F.sum("records_written"), F.lit(0)).cast("bigint").alias("records_written"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_runs"),
        F.count_if(F.col("status") == FAILED_STATUS).alias("failed_runs"),
        F.sum("health_score").alias("_hs"),
        F.count("health_score").alias("_hn"),
        F.count_if(_strict_sla_met()).alias("_met"),
        F.count(F.lit(1)).alias("_runs"),
    )
    opened = events.where(
        ((F.col("entity_type") == "INCIDENT") & (F.col("status") == "OPEN"))
        | ((F.col("entity_type") == "ALERT") & (F.col("status") == "NEW"))
    ).groupBy(utc_date("event_time").alias("day")).agg(
        F.count_distinct(F.when(F.col("entity_type") == "INCIDENT", F.col("entity_id"))).alias("incidents_opened"),
        F.count_distinct(F.when(F.col("entity_type") == "ALERT", F.col("entity_id"))).alias("alerts_raised"),
    )
    joined = run_days.join(opened, "day", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "day",
        F.coalesce("records_read", zero).alias("records_read"),
        F.coalesce("records_written", zero).alias("records_written"),
        F.coalesce("successful_runs", zero).alias("successful_runs"),
        F.coalesce("failed_runs", zero).alias("failed_runs"),
        F.coalesce(
            F.when(F.col("_hn") > 0, round_half_up(F.col("_hs") / F.col("_hn").cast("decimal(20,0)"), 2, 12)),
            F.lit(0).cast("decimal(12,2)"),
        ).alias("average_health"),
        F.coalesce(percent("_met", "_runs", 2, 7), F.lit(0).cast("decimal(7,2)")).alias("sla_compliance"),
        F.coalesce("incidents_opened", zero).alias("incidents_opened"),
        F.coalesce("alerts_raised", zero).alias("alerts_raised"),
    )


def report_by_period(runs: DataFrame) -> DataFrame:
    """Run figures per day, week, month and in total, for every pipeline and for all together.

    Runs are added up once, per pipeline and UTC day.  Every longer period and the whole
    platform (NULL ``pipeline_name``) come from those sums in one set of groupings, so the
    figures agree, and means are of runs, never of means.
    """
    sums = {
        "total_runs": F.count(F.lit(1)), "successful_runs": F.count_if(F.col("status") == SUCCESS),
        "failed_runs": F.count_if(F.col("status") == FAILED_STATUS), "_met": F.count_if(_strict_sla_met()),
    }
    for c in ("recovery_minutes", "acknowledgement_minutes"):
        sums |= {f"_{c}": F.sum(exact_decimal(c)), f"_n_{c}": F.count(c)}
    day = F.col("day")
    periods = {"DAILY": day, "WEEKLY": F.trunc("day", "week"), "MONTHLY": F.trunc("day", "month"), "TOTAL": F.lit(None).cast("date")}
    daily = runs.groupBy("pipeline_name", utc_date("start_time").alias("day")).agg(*[v.alias(k) for k, v in sums.items()])
    placed = daily.select("*", F.inline(F.array(*[F.struct(F.lit(k).alias("period_type"), v.alias("period_start")) for k, v in periods.items()])))
    period = [F.col("period_type"), F.col("period_start")]
    grouped = placed.groupingSets([[*period, F.col("pipeline_name")], period], *period, F.col("pipeline_name")).agg(*[F.sum(k).alias(k) for k in sums])

    def mean(c: str) -> Column:
        return F.when(F.col(f"_n_{c}") == 0, F.lit(0).cast("decimal(12,2)")).otherwise(
            round_half_up(F.col(f"_{c}") / F.col(f"_n_{c}").cast("decimal(20,0)"), 2, 12)
        )

    return grouped.select(
        *period, "pipeline_name", "total_runs", "successful_runs", "failed_runs",
        percent("successful_runs", "total_runs", 2, 7).alias("availability"), percent("_met", "total_runs", 2, 7).alias("sla_compliance"),
        mean("recovery_minutes").alias("mttr_minutes"), mean("acknowledgement_minutes").alias("mtta_minutes"),
    )


def breach_alerts(runs: DataFrame, window_minutes: int = 20) -> DataFrame:
    """One critical alert per run that missed its SLA, raised when the run ended.

    An alert is suppressed when the same pipeline raised another, suppressed or not, up to
    ``window_minutes`` before.  Only the nearest earlier alert needs looking at, which a
    balanced ordered scan finds also for a pipeline with most of the breaches.
    """
    breaches = runs.where(F.col("duration_exact") > F.col("sla_minutes")).select(
        "run_id", "pipeline_name", F.lit("CRITICAL").alias("severity"), F.lit("Pipeline SLA Breached").alias("title"),
        F.col("end_time").alias("raised_at"), round_half_up(_delay(), 2, 18).alias("delay_minutes"),
        F.coalesce(_breached_tasks(F.col("tasks")), F.array().cast("array<string>")).alias("breached_tasks"),
    )
    scanned = ordered_scan(breaches, ["pipeline_name"], ["raised_at", "run_id"], [("_prev", "lag", F.col("raised_at"))])
    repeated = F.col("_prev") >= F.col("raised_at") - F.make_dt_interval(mins=F.lit(window_minutes))
    return scanned.select(*breaches.columns, F.when(repeated, "SUPPRESSED").otherwise("PROCESSED").alias("alert_status"))
