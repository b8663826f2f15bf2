"""Operator tests on small frames built here, including NULLs, ties and repeats."""

import os
import random
import tempfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakekit.functions import masks
from lakekit.operators import alerts, governance, incremental, lineage, operations, quality, rental, rules, sales
from lakekit.operators.asof import asof_lookup
from lakekit.sources.files import partitioned_write

UTC = timezone.utc


def ts(minutes: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def test_daily_summary_hand_computed(spark):
    rows = [(i, "S1", f"C{i}", "P1", date(2026, 7, 1), q, p) for i, (q, p) in
            enumerate([(1, 50000.0), (2, 500.0), (1, 1500.0), (1, 12000.0), (2, 9000.0)])]
    df = spark.createDataFrame(rows, "sale_id long, store_id string, customer_id string, product_id string, "
                                     "sale_date date, quantity int, price double")
    silver = df.withColumn("sales_amount", sales.line_amount())
    r = sales.daily_sales_summary(silver).first()
    assert (r.total_orders, r.total_quantity) == (5, 7)
    assert r.total_revenue == Decimal("82500.00")
    assert r.average_order_value == Decimal("16500.00")
    assert r.average_selling_price == Decimal("14600.00")
    assert r.average_items_per_order == Decimal("1.40")


def test_line_amount_rounds_half_up_on_shortest_decimal(spark):
    df = spark.createDataFrame([(1, 1.005), (3, 2.675), (1, None)], "quantity int, price double")
    got = [r[0] for r in df.select(sales.line_amount()).collect()]
    assert got == [Decimal("1.01"), Decimal("8.03"), None]


def test_price_tag_and_response_quality_bands(spark):
    listings = spark.createDataFrame(
        [(i, Decimal(p) if p is not None else None) for i, p in
         enumerate(["99", "100", "199", "200", None, "99.49", "99.50", "199.50"])],
        "listing_id long, price_per_night decimal(18,2)",
    )
    for c in rental.LISTING_SILVER_COLUMNS:
        if c not in listings.columns and c != "price_per_night_tag":
            listings = listings.withColumn(c, F.lit(None).cast("string"))
    tags = [r.price_per_night_tag for r in rental.listing_price_tag(listings).orderBy("listing_id").collect()]
    assert tags == ["low", "medium", "medium", "high", "high", "low", "medium", "high"]
    hosts = spark.createDataFrame([(i, r) for i, r in enumerate([96, 95, 80, 60, None])], "host_id long, response_rate long")
    hosts = hosts.withColumns({"host_name": F.lit("a  b c"), "host_since": F.lit(None).cast("date"),
                               "is_superhost": F.lit(None).cast("boolean"), "created_at": F.lit(None).cast("timestamp")})
    out = rental.host_response_quality(hosts).orderBy("host_id").collect()
    assert [r.response_rate_quality for r in out] == ["VERY GOOD", "GOOD", "FAIR", "POOR", "POOR"]
    assert out[0].host_name == "a__b_c"


def test_duplicate_check_counts_keys_over_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "sale_id long")
    summary, repeated = quality.check_duplicates(df, ["sale_id"], 0.0)
    r = summary.first()
    assert (r.total_rows, r.duplicate_keys, r.duplicate_rows) == (4, 1, 3)
    assert r.duplicate_percentage == Decimal("25.00") and r.status == "FAILED"
    assert [(x.sale_id, x.occurrences) for x in repeated.collect()] == [(1, 3)]


def test_null_check_compares_exact_percentage(spark):
    df = spark.createDataFrame([(None,)] + [(1,)] * 19999, "sale_id long")
    r = quality.check_nulls(df, {"sale_id": 0.0}).first()
    assert r.null_percentage == Decimal("0.01") and r.status == "FAILED"
    df = spark.createDataFrame([(None,)] + [(1,)] * 200000, "sale_id long")
    r = quality.check_nulls(df, {"sale_id": 0.0}).first()
    assert r.null_percentage == Decimal("0.00") and r.status == "FAILED"


def test_profile_counts_null_as_a_distinct_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "v string")
    r = governance.profile_table(df, "t").first()
    assert (r.null_count, r.distinct_count) == (1, 3)
    assert r.uniqueness_percentage == 75.0 and r.min_value is None


def test_masks_for_a_non_admin(spark):
    p = masks.Principal.of("someone")
    hr = masks.Principal.of("hr", "hr_analysts")
    df = spark.createDataFrame(
        [("jo@example.com", "5550001234", Decimal("85000.00")), ("bad", "123", None), (None, None, None)],
        "email string, phone string, salary decimal(18,2)",
    )
    got = df.select(
        masks.mask_email("email", p), masks.mask_phone("phone", p), masks.mask_salary("salary", hr)
    ).collect()
    assert tuple(got[0]) == ("j********@example.com", "55******34", Decimal("90000.00"))
    assert tuple(got[1]) == ("********", "******", None)
    assert tuple(got[2]) == (None, None, None)
    admin = masks.Principal.of("boss", "security_admins")
    assert df.select(masks.mask_email("email", admin)).first()[0] == "jo@example.com"


def _runs(spark, rows):
    schema = (
        "run_id string, pipeline_name string, status string, start_time timestamp, end_time timestamp, "
        "records_read bigint, records_written bigint, records_failed bigint, duplicate_records bigint, "
        "validation_failures bigint, validation_percentage double, sla_minutes double, retry_count int, "
        "recovery_minutes double, acknowledgement_minutes double, tasks array<struct<task_name: string, "
        "sla_minutes: double, duration_minutes: double, status: string>>"
    )
    return operations.clean_runs(spark.createDataFrame(rows, schema))


def test_run_metrics_and_weighted_health(spark):
    runs = _runs(spark, [
        ("r1", "p", "success ", ts(0), ts(30), 1000, 980, 20, 10, 5, 95.0, 60.0, 0, None, None, None),
        ("r2", "p", None, ts(100), ts(130), 100, 98, 2, 10, 0, 95.0, 60.0, 0, None, None, []),
        ("r3", "p", "FAILED", ts(200), None, 0, None, None, None, None, None, None, 1, None, None, None),
    ])
    m = {r.run_id: r for r in operations.run_metrics(runs).collect()}
    assert (m["r1"].success_rate, m["r1"].quality_score) == (Decimal("98.00"), Decimal("98.50"))
    assert m["r1"].status == "SUCCESS" and m["r2"].status == "UNKNOWN"
    assert (m["r3"].success_rate, m["r3"].duration_minutes) == (Decimal("0.00"), None)
    h = {r.run_id: r for r in operations.weighted_health(runs).collect()}
    assert (h["r2"].health_score, h["r2"].health_status, h["r2"].risk_level) == (Decimal("97.00"), "HEALTHY", "LOW")
    assert h["r2"].issues == ["LOW_SUCCESS_RATE", "LOW_VALIDATION", "LOW_QUALITY"]


def test_penalty_health_example(spark):
    runs = _runs(spark, [
        ("a", "p", "FAILED", ts(0), ts(10), 1, 1, 0, 0, 0, 100.0, 60.0, 1, None, None, None),
        ("b", "p", "FAILED", ts(20), ts(30), 1, 1, 0, 0, 0, 100.0, 60.0, 0, None, None, None),
        ("c", "p", "SUCCESS", ts(40), ts(140), 1, 1, 0, 0, 0, 100.0, None, 0, None, None, None),
    ])
    r = operations.penalty_health(runs).first()
    assert (r.failure_count, r.retry_count, r.health_score, r.health_category) == (2, 1, 55, "CRITICAL")
    assert r.sla_status == "SLA_BREACHED" and r.sla_minutes == 60.0


def _incidents(spark, rows):
    return spark.createDataFrame(
        rows, "incident_id string, severity string, title string, created_time timestamp, ended_time timestamp, "
              "is_active boolean"
    )


def test_escalation_levels(spark):
    as_of = ts(100)
    inc = _incidents(spark, [
        (f"i{age}", " critical", "t", as_of - timedelta(minutes=age), None, True) for age in (4, 5, 30, 60)
    ] + [("w", "WARNING", "t", as_of - timedelta(minutes=45), None, True),
         ("n", "INFO", "t", as_of - timedelta(minutes=500), None, True),
         ("x", "CRITICAL", "t", as_of - timedelta(minutes=500), None, False)])
    got = {r.incident_id: r.escalation_level for r in alerts.incident_escalation(inc, as_of).collect()}
    assert got == {"i5": 1, "i30": 2, "i60": 3, "w": 1}
    history = spark.createDataFrame([("i60", 3)], "incident_id string, escalation_level int")
    again = {r.incident_id for r in alerts.incident_escalation(inc, as_of, history).collect()}
    assert "i60" not in again


def _brute_duplicates(rows):
    out = {}
    for i, title, c, e, _ in rows:
        best = None
        if title is not None:
            for j, t2, c2, e2, _ in rows:
                if t2 == title and c2 < c and (e2 is None or e2 > c):
                    if best is None or (c2, j) < best:
                        best = (c2, j)
        out[i] = best[1] if best else None
    return out


def test_incident_duplicates_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for n in range(300):
        c = ts(rng.randint(0, 60))
        e = None if rng.random() < 0.3 else c + timedelta(minutes=rng.randint(0, 30))
        title = rng.choice(["a", "b", None])
        rows.append((f"inc{n:03d}", title, c, e, None))
    df = spark.createDataFrame(
        [(i, "HIGH", t, c, e, True) for i, t, c, e, _ in rows],
        "incident_id string, severity string, title string, created_time timestamp, ended_time timestamp, is_active boolean",
    )
    got = {r.incident_id: r.duplicate_of for r in alerts.incident_duplicates(df).collect()}
    assert got == _brute_duplicates(rows)


def test_window_dedupe_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for n in range(300):
        rows.append((f"a{n:03d}", rng.choice(["p", None]), rng.choice(["t1", "t2"]), "ERROR", ts(rng.randint(0, 200)),
                     None))
    df = spark.createDataFrame(rows, "entity_id string, pipeline_name string, title string, severity string, "
                                     "created_time timestamp, message string")
    kept = {r.alert_id for r in alerts.alert_window_dedupe(df, 20).collect()}
    expected = set()
    for i, p, t, s, c, _ in rows:
        dropped = any(
            j != i and (p2, t2, s2) == (p, t, s) and ((c - timedelta(minutes=20) <= c2 < c) or (c2 == c and j < i))
            for j, p2, t2, s2, c2, _ in rows
        )
        if not dropped:
            expected.add(i)
    assert kept == expected


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    versions = [(k, ts(rng.randint(0, 100)), f"v{n}") for n, k in enumerate(rng.choices([1, 2, 3], k=40))]
    versions = list({(k, t): (k, t, v) for k, t, v in versions}.values())
    queries = [(f"q{n}", rng.choice([1, 2, 3, 4, None]), ts(rng.randint(-10, 110))) for n in range(200)]
    v = spark.createDataFrame(versions, "k long, t timestamp, v string")
    q = spark.createDataFrame(queries, "qid string, k long, t timestamp")
    got = {r.qid: (r._version.v if r._version else None)
           for r in asof_lookup(q, v, "k", "t", "k", "t", ["v"]).collect()}
    for qid, k, t in queries:
        cands = [(vt, vv) for vk, vt, vv in versions if vk == k and vt <= t]
        assert got[qid] == (max(cands)[1] if cands else None)


def test_rule_cascade_keeps_every_row(spark):
    df = spark.createDataFrame(
        [(" A1 ", "x", 5), ("A1", "y", 3), ("A1", "y", 3), ("B2", None, 1), ("C3", "z", -1), (None, "q", 1)],
        "id string, name string, amount int",
    )
    std = rules.standardize(df)
    result = rules.run_cascade(std, [
        rules.required(["id", "name"], ["id"]),
        rules.DuplicateRule("DUPLICATE_ID", ["id"]),
        rules.RowRule("NEGATIVE_AMOUNT", F.col("amount") < 0),
    ])
    tagged = result.tagged().collect()
    reasons = sorted(((r.id or "", r.quarantine_reason or "") for r in tagged))
    assert reasons == sorted([
        ("A1", "DUPLICATE_ID"), ("A1", "DUPLICATE_ID"), ("A1", "DUPLICATE_ID"), ("A1", ""),
        ("B2", "REQUIRED_FIELD_MISSING"), ("C3", "NEGATIVE_AMOUNT"), ("", "REQUIRED_FIELD_MISSING"),
    ])
    survivor = [r for r in tagged if r.quarantine_reason is None][0]
    assert (survivor.name, survivor.amount) == ("x", 5)
    survivors = sum(s.count() for s in result.duplicate_survivors)
    assert len(tagged) - survivors == df.count()


def test_merge_on_change_is_idempotent_and_keeps_first_metadata(spark):
    schema = "k long, v string, h string, first_seen string"
    target = spark.createDataFrame([(1, "a", "h1", "day1"), (2, "b", "h2", "day1")], schema)
    source = spark.createDataFrame([(1, "a2", "h1x", "day2"), (3, "c", "h3", "day2"), (2, "b", None, "day2")], schema)
    once = incremental.merge_on_change(target, source, ["k"], "h", ["v"])
    twice = incremental.merge_on_change(once, source, ["k"], "h", ["v"])
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, "a2", "h1x", "day1"), (2, "b", "h2", "day1"), (3, "c", "h3", "day2")]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_scd2_snapshot_over_three_batches(spark):
    schema = "k long, v string, updated_at timestamp"
    history = None
    batches = [
        [(1, "a", ts(0)), (2, "b", ts(0))],
        [(1, "a2", ts(10)), (1, "old", ts(-5))],
        [(1, "a2", ts(10)), (3, "c", ts(20))],
    ]
    for batch in batches:
        history = incremental.scd2_snapshot(history, spark.createDataFrame(batch, schema), "k", "updated_at")
    rows = sorted(tuple(r) for r in history.select("k", "v", "valid_from", "valid_to").collect())
    open_end = datetime(9999, 12, 31)
    assert rows == [
        (1, "a", ts(0).replace(tzinfo=None), ts(10).replace(tzinfo=None)),
        (1, "a2", ts(10).replace(tzinfo=None), open_end),
        (2, "b", ts(0).replace(tzinfo=None), open_end),
        (3, "c", ts(20).replace(tzinfo=None), open_end),
    ]


def test_incremental_append_replay_adds_nothing(spark):
    schema = "id long, created_at timestamp"
    target = spark.createDataFrame([(1, ts(0)), (2, ts(5))], schema)
    source = spark.createDataFrame([(3, ts(5)), (4, ts(6)), (5, None)], schema)
    new = incremental.incremental_append(target, source, "created_at")
    assert [r.id for r in new.collect()] == [4]
    assert incremental.incremental_append(target.unionByName(new), source, "created_at").count() == 0


def test_lineage_walk_survives_cycles(spark):
    decl = spark.createDataFrame(
        [("p", s, t, "X", []) for s, t in [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "d")]],
        "pipeline_name string, source_table string, target_table string, transformation_type string, "
        "columns array<struct<source_column: string, target_column: string>>",
    )
    edges = lineage.lineage_edges(decl)
    down = {r.node: r.depth for r in lineage.lineage_impact(edges, ["a"]).collect()}
    assert down == {"b": 1, "d": 1, "c": 2}
    up = {r.node: r.depth for r in lineage.lineage_impact(edges, ["d"], "upstream").collect()}
    assert up == {"a": 1, "c": 1, "b": 2}


def test_partitioned_write_replaces_only_written_days(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lakekit-part-"), "t")
    schema = "id long, d date"
    partitioned_write(spark.createDataFrame([(1, date(2026, 1, 1)), (2, date(2026, 1, 2))], schema), out, "d")
    partitioned_write(spark.createDataFrame([(3, date(2026, 1, 2))], schema), out, "d")
    got = sorted((r.id, r.day) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1), (3, 2)]


def test_bronze_stream_restart_adds_nothing(spark, sf001):
    from lakekit.streaming.bronze import stream_bronze_split

    work = tempfile.mkdtemp(prefix="lakekit-stream-")
    paths = stream_bronze_split(spark, sf001, work, "Retail Batch Pipeline")
    first = spark.read.parquet(paths["bronze"]).count()
    stream_bronze_split(spark, sf001, work, "Retail Batch Pipeline")
    assert spark.read.parquet(paths["bronze"]).count() == first
    audit = spark.read.parquet(paths["audit"]).agg(F.sum("rows_read"), F.sum("rows_written")).first()
    quarantined = spark.read.parquet(paths["quarantine"]).count()
    assert audit[1] == first and audit[0] == first + quarantined


def test_bronze_audit_counts_rows_as_they_are_written(spark, tmp_path, monkeypatch):
    from lakekit.sources.tables import SCHEMAS
    from lakekit.streaming.bronze import stream_bronze_split

    def land(*rescued):
        rows = [(i, None, None, None, None, None, None, "a.csv", None, text) for i, text in enumerate(rescued)]
        spark.createDataFrame(rows, SCHEMAS["store_sales"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "store_sales.parquet"))

    def drained():
        paths = stream_bronze_split(spark, str(tmp_path), str(tmp_path / "work"), "Retail Batch Pipeline")
        counts = ("rows_read", "rows_written", "rows_quarantined")
        return [spark.read.parquet(paths[name]).count() for name in ("bronze", "quarantine")], [
            tuple(r) for r in spark.read.parquet(paths["audit"]).orderBy("batch_id").select(*counts).collect()
        ]

    monkeypatch.setattr(type(spark.range(1)), "agg", None)  # no pass over the batch only to count it
    land("1,x", "2,y")  # made-up broken lines
    assert drained() == ([0, 2], [(2, 0, 2)])
    land(None, None, None, "3,z")
    assert drained() == ([3, 3], [(2, 0, 2), (4, 3, 1)])
    land(None)
    assert drained() == ([4, 3], [(2, 0, 2), (4, 3, 1), (1, 1, 0)])


def test_nightly_job_checks_what_it_wrote(spark, sf001):
    from lakekit.plans.sales import run_sales_medallion
    from lakekit.sources.tables import read_table

    work = tempfile.mkdtemp(prefix="lakekit-nights-")
    landing = read_table(spark, sf001, "store_sales").where("sale_id % 10 = 0")
    first = run_sales_medallion(spark, sf001, f"file:{work}", "1", landing)
    # A made-up bad row in the silver table that the second night merges into.
    bad = spark.read.parquet(first["silver"]).limit(1).withColumn("sale_id", F.lit(-1).cast("long")).withColumn("quantity", F.lit(-5))
    bad.write.mode("append").parquet(first["silver"])
    later = landing.limit(0)
    second = run_sales_medallion(spark, sf001, f"file:{work}", "2", later)
    state = {t: sorted(map(str, spark.read.parquet(second[t]).collect())) for t in ("bronze", "silver", "gold")}
    run_sales_medallion(spark, sf001, f"file:{work}", "2", later)
    assert state == {t: sorted(map(str, spark.read.parquet(second[t]).collect())) for t in state}
    checks = {(r.run_id, r.validation_name): r.status for r in spark.read.parquet(second["validation"]).collect()}
    assert checks.get((2, "BUSINESS"), "FAILED") == "FAILED"
    audit = {(r.run_id, r.layer): r for r in spark.read.parquet(second["audit"]).collect()}
    assert len(audit) == 6 and all(r.records_rejected == 0 for (_, layer), r in audit.items() if layer == "Gold")
    assert audit[1, "Bronze"].records_read == landing.count() and audit[2, "Bronze"].records_read == 0
    assert [audit[2, layer].records_written for layer in ("Silver", "Gold")] == [len(state["silver"]), len(state["gold"])]
    repeated = spark.read.option("header", True).csv(second["repeated_keys"])
    assert repeated.count() == landing.where("rescued_data IS NULL").groupBy("sale_id").count().where("count > 1").count()


def test_gold_is_not_written_when_a_kpi_is_impossible(spark, sf001, monkeypatch):
    from lakekit.plans import sales

    work = tempfile.mkdtemp(prefix="lakekit-kpi-")
    real = sales.ops.daily_sales_summary
    monkeypatch.setattr(sales.ops, "daily_sales_summary", lambda s: real(s).withColumn("total_revenue", F.lit(-1).cast("decimal(18,2)")))
    landing = sales.read_table(spark, sf001, "store_sales").where("sale_id % 50 = 0")
    with pytest.raises(Exception, match="gold KPI check"):
        sales.run_sales_medallion(spark, sf001, work, "1", landing)
    assert not os.path.exists(f"{work}/gold_daily_sales")


def test_schema_check_sees_the_stored_table(spark, sf001):
    from lakekit.plans.sales import schema_check
    from lakekit.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="lakekit-schema-")
    changed = read_table(spark, sf001, "store_sales").drop("price").withColumn("extra", F.lit(1)).withColumn("quantity", F.col("quantity").cast("string"))
    changed.write.parquet(f"{root}/store_sales.parquet")
    status = {r.column_name: r.status for r in schema_check(spark, root).collect()}
    assert (status["price"], status["extra"], status["quantity"]) == ("MISSING", "UNEXPECTED", "TYPE_MISMATCH")


def test_lineage_walk_has_no_depth_limit(spark):
    decl = spark.createDataFrame([("p", f"t{i}", f"t{i + 1}", "X", []) for i in range(60)],
                                 "pipeline_name string, source_table string, target_table string, transformation_type string, "
                                 "columns array<struct<source_column: string, target_column: string>>")
    walk = {r.node: r.depth for r in lineage.lineage_impact(lineage.lineage_edges(decl), ["t0"]).collect()}
    assert walk == {f"t{i}": i for i in range(1, 61)}


def test_scd2_as_of_picks_the_version_valid_at_the_time(spark):
    dim = spark.createDataFrame(
        [(1, "v1", ts(0), ts(10)), (1, "v2", ts(10), datetime(9999, 12, 31, tzinfo=UTC)), (2, "w1", ts(5), ts(6))],
        "k long, attr string, valid_from timestamp, valid_to timestamp",
    )
    facts = spark.createDataFrame(
        [("f1", 1, ts(-1)), ("f2", 1, ts(0)), ("f3", 1, ts(10)), ("f4", 2, ts(7)), ("f5", 3, ts(1)), ("f6", None, ts(1))],
        "fid string, k long, t timestamp",
    )
    got = {r.fid: r.attr for r in incremental.scd2_as_of(facts, dim, "k", "k", "t").collect()}
    assert got == {"f1": None, "f2": "v1", "f3": "v2", "f4": None, "f5": None, "f6": None}


def test_host_versions_end_where_the_next_begins(spark, sf001):
    from pyspark.sql import Window

    from lakekit.sources.tables import read_table

    versions = rental.host_snapshot(read_table(spark, sf001, "hosts"))
    following = F.lead("valid_from").over(Window.partitionBy("host_id").orderBy("valid_from"))
    wrong = versions.withColumn("_end", F.coalesce(following, F.lit("9999-12-31").cast("timestamp"))).where("NOT valid_to <=> _end")
    assert versions.count() > 0 and wrong.count() == 0


def test_csv_landing_stream_rescues_bad_lines_and_processes_new_files_once(spark):
    from lakekit.streaming.bronze import stream_bronze_split
    from lakekit.streaming.files import stream_csv_landing

    # Made-up landing files; the second line of the first file is deliberately malformed.
    landing = tempfile.mkdtemp(prefix="lakekit-landing-")
    header = "sale_id,store_id,customer_id,product_id,sale_date,quantity,price,ingested_at\n"
    with open(os.path.join(landing, "sales_001_20260101.csv"), "w") as f:
        f.write(header + "1,S001,C1,P1,2026-01-01,2,10.5,2026-01-02T01:00:00Z\n"
                         "2,S001,C2,P2,2026-01-01,two,3.0,2026-01-02T01:00:00Z\n")
    schema = ("sale_id bigint, store_id string, customer_id string, product_id string, sale_date date, "
              "quantity int, price double, ingested_at timestamp")
    work = tempfile.mkdtemp(prefix="lakekit-csvstream-")

    def run():
        return stream_bronze_split(spark, "", work, "Retail Batch Pipeline",
                                   stream=stream_csv_landing(spark, landing, schema))

    paths = run()
    assert [r.sale_id for r in spark.read.parquet(paths["bronze"]).collect()] == [1]
    bad = spark.read.parquet(paths["quarantine"]).collect()
    assert len(bad) == 1 and "two" in bad[0].rescued_data and bad[0].source_file == "sales_001_20260101.csv"
    run()
    assert spark.read.parquet(paths["bronze"]).count() == 1
    with open(os.path.join(landing, "sales_002_20260101.csv"), "w") as f:
        f.write(header + "3,S002,C3,P3,2026-01-01,1,1.0,2026-01-02T02:00:00Z\n")
    run()
    assert sorted(r.sale_id for r in spark.read.parquet(paths["bronze"]).collect()) == [1, 3]


def test_zorder_rewrite_keeps_content_and_clusters_both_columns(spark):
    from lakekit.sources.files import cluster_rewrite

    rows = [(i, f"S{(i * 7919) % 50:03d}", i % 13) for i in range(5000)]
    df = spark.createDataFrame(rows, "sale_id long, store_id string, v int")
    out = os.path.join(tempfile.mkdtemp(prefix="lakekit-z-"), "t")
    cluster_rewrite(df, out, ["sale_id", "store_id"], target_files=8)
    back = spark.read.parquet(out)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    per_file = back.groupBy(F.input_file_name()).agg(
        F.count_distinct("store_id").alias("stores"), (F.max("sale_id") - F.min("sale_id")).alias("span")
    ).collect()
    assert len(per_file) == 8
    assert max(r.stores for r in per_file) < 50 and max(r.span for r in per_file) < 5000
    # A filter on one store can skip files by their smallest and largest store.
    ranges = back.groupBy(F.input_file_name()).agg(F.min("store_id").alias("low"), F.max("store_id").alias("high")).collect()
    assert sum(r.low <= "S005" <= r.high for r in ranges) <= 4


def test_zorder_key_looks_for_each_bucket_once(spark):
    from lakekit.sources.files import zorder_key

    values = [None, float("-inf"), float("inf"), float("nan"), *[i * 7919 % 1000 + 0.5 for i in range(1000)]]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    key = zorder_key(df, ["v"])
    edge = sorted(v for v in values[4:])[500]
    assert max(str(key).count(f" {v}") for v in (edge - 2, edge - 1, edge, edge + 1, edge + 2, edge + 3)) == 1
    keys = [r.k for r in df.select("v", key.alias("k")).orderBy(F.col("v").asc_nulls_first()).collect()]
    assert keys == sorted(keys) and keys[0] == 0 and len(set(keys)) == 256


def test_rental_rerun_on_unchanged_input_changes_no_table(spark, sf001):
    from lakekit.plans.rental import run_rental_warehouse

    first = run_rental_warehouse(spark, sf001, tempfile.mkdtemp(prefix="lakekit-rental1-"))
    second = run_rental_warehouse(spark, sf001, tempfile.mkdtemp(prefix="lakekit-rental2-"), previous=first)
    for name, path in first.items():
        a, b = spark.read.parquet(path), spark.read.parquet(second[name])
        assert a.count() == b.count() and a.exceptAll(b).count() == 0, name


def test_rental_csv_bulk_load_pads_short_rows_and_drops_extra_fields(spark):
    from lakekit.plans.rental import run_rental_warehouse

    # Made-up rental source files: one short row (missing fields) and one row with an extra field.
    src = tempfile.mkdtemp(prefix="lakekit-rentalcsv-")
    files = {
        "bookings.csv": "booking_id,listing_id,booking_date,nights_booked,booking_amount,cleaning_fee,service_fee,"
                        "booking_status,created_at\n"
                        "B1,1,2026-01-05T10:00:00Z,2,150.00,10.00,5.00,confirmed,2026-01-05T11:00:00Z\n"
                        "B2,1,2026-01-06T10:00:00Z,3\n",
        "listings.csv": "listing_id,host_id,property_type,room_type,city,country,accommodates,bedrooms,bathrooms,"
                        "price_per_night,created_at\n"
                        "1,7,House,Entire home,Lima,Peru,4,2,1.5,99.50,2026-01-01T00:00:00Z,unexpected\n",
        "hosts.csv": "host_id,host_name,host_since,is_superhost,response_rate,created_at\n"
                     "7,Ana  Maria,2020-01-01,true,97,2026-01-01T00:00:00Z\n",
    }
    for name, text in files.items():
        with open(os.path.join(src, name), "w") as f:
            f.write(text)
    paths = run_rental_warehouse(spark, src, tempfile.mkdtemp(prefix="lakekit-rentalcsvw-"), source_format="csv")
    fact = {r.booking_id: r for r in spark.read.parquet(paths["gold_fact"]).collect()}
    assert fact["B1"].total_amount == Decimal("300.00") and fact["B1"].host_id == 7
    assert fact["B2"].total_amount is None and fact["B2"].price_per_night == Decimal("99.50")
    listing = spark.read.parquet(paths["silver_listings"]).first()
    assert listing.price_per_night_tag == "medium"


def test_upsert_by_key_replaces_inserts_keeps_and_preserves_column_order(spark):
    schema = "v string, k long, w int"
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], schema)
    source = spark.createDataFrame([("a2", 1, 2), ("c", 3, 2)], schema)
    out = incremental.upsert_by_key(target, source, ["k"])
    assert out.columns == ["v", "k", "w"]
    assert sorted(tuple(r) for r in out.collect()) == [("a2", 1, 2), ("b", 2, 1), ("c", 3, 2)]
