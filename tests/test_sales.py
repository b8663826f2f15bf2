from datetime import date, datetime, timezone

import pytest

from lakekit.functions.columns import record_hash
from lakekit.operators import quality
from lakekit.operators import sales as ops
from lakekit.operators.incremental import merge_on_change
from lakekit.plans import sales, sales_sql
from oracle import assert_same, data_root, duck

CASES = [
    (sales.repeated_key_report, sales_sql.REPEATED_KEY_REPORT_SQL),
    (sales.sales_nightly_run, sales_sql.SALES_NIGHTLY_RUN_SQL),
    (sales.sales_silver_refresh, sales_sql.SILVER_SALES_SQL),
    (sales.sales_gold_refresh, sales_sql.DAILY_SALES_SUMMARY_SQL),
    (sales.monthly_revenue, sales_sql.MONTHLY_REVENUE_SQL),
    (sales.category_revenue, sales_sql.CATEGORY_REVENUE_SQL),
    (sales.top_products, sales_sql.TOP_PRODUCTS_SQL),
    (sales.top_stores, sales_sql.TOP_STORES_SQL),
    (sales.sales_trend, sales_sql.SALES_TREND_SQL),
    (sales.customer_growth, sales_sql.CUSTOMER_GROWTH_SQL),
    (sales.null_check, sales_sql.NULL_CHECK_SQL),
    (sales.duplicate_check, sales_sql.DUPLICATE_CHECK_SQL),
    (sales.business_rule_check, sales_sql.BUSINESS_RULE_CHECK_SQL),
    (sales.layer_count_reconciliation, sales_sql.LAYER_COUNT_RECONCILIATION_SQL),
    (sales.revenue_reconciliation, sales_sql.REVENUE_RECONCILIATION_SQL),
    (sales.landing_file_check, sales_sql.LANDING_FILE_CHECK_SQL),
    (sales.file_arrival_check, sales_sql.FILE_ARRIVAL_CHECK_SQL),
    (sales.foreign_key_check, sales_sql.FOREIGN_KEY_CHECK_SQL),
    (sales.sales_partitioned_export, sales_sql.SALES_PARTITIONED_EXPORT_SQL),
    (sales.sales_cluster_rewrite, sales_sql.SALES_CLUSTER_REWRITE_SQL),
    (sales.sales_bronze_ingest, sales_sql.SALES_BRONZE_INGEST_SQL),
    (sales.schema_check, sales_sql.SCHEMA_CHECK_SQL),
    (sales.landing_schema_drift, sales_sql.LANDING_SCHEMA_DRIFT_SQL),
    (sales.sales_partition_merge, sales_sql.SALES_PARTITION_MERGE_SQL),
    (sales.sales_nightly_validation, sales_sql.SALES_NIGHTLY_VALIDATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    root = data_root(scale)
    got = {r.sale_date: r for r in sales.sales_daily_approx_distinct(spark, root).collect()}
    exact = duck(root).execute(sales_sql.SALES_DAILY_EXACT_DISTINCT_SQL).fetchall()
    assert len(got) == len(exact)
    for day, rows, customers, products in exact:
        r = got[day]
        assert r.sale_rows == rows
        assert abs(r.approx_customers - customers) <= 0.05 * customers
        assert abs(r.approx_products - products) <= 0.05 * products


def test_nightly_suite_runs_every_check_in_the_second_mode(spark, sf001):
    rows = sales.nightly_validation_suite(spark, sf001, stop_on_failure=False).collect()
    assert [r.check_order for r in rows] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_moving_reach_within_five_percent(spark, scale):
    root = data_root(scale)
    got = {r.sale_date: r for r in sales.rolling_customer_reach(spark, root).collect()}
    exact = duck(root).execute(sales_sql.EXACT_CUSTOMER_REACH_SQL).fetchall()
    assert len(got) == len(exact) > 100
    for day, rows, recent, month in exact:
        assert got[day].sale_rows_28_days == rows
        assert abs(got[day].customers_28_days - recent) <= 0.05 * recent
        assert abs(got[day].customers_month_to_date - month) <= 0.05 * month


def test_reach_of_a_new_day_needs_no_old_sales(spark, sf001, tmp_path):
    silver = sales.silver_sales(spark, sf001)
    last = "sale_date = date'2026-06-30'"
    sales.refresh_reach(spark, silver.where(f"NOT {last}"), str(tmp_path / "daily"))
    added = sales.refresh_reach(spark, silver.where(last), str(tmp_path / "daily"))
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, sales.rolling_customer_reach(spark, sf001).collect()))


def test_run_ids_may_look_like_numbers(spark, sf001, tmp_path):
    paths = sales.run_sales_medallion(spark, sf001, str(tmp_path / "work"), "001")
    assert_same(spark.read.parquet(paths["gold"]), duck(sf001), sales_sql.DAILY_SALES_SUMMARY_SQL)


def _plan(capsys, df) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_silver_merge_shuffles_new_sales_once(spark, sf001, tmp_path, capsys):
    new = sales.silver_sales(spark, sf001).withColumn("record_hash", record_hash(ops.SALES_VALUE_COLUMNS))
    new.limit(10).write.parquet(str(tmp_path / "state"))
    merged = merge_on_change(spark.read.parquet(str(tmp_path / "state")), new, ["sale_id"], "record_hash", ["price"])
    assert _plan(capsys, merged).count("Exchange hashpartitioning(sale_id") == 2  # the state and the landing rows


def test_newest_copy_of_a_sale_with_ties_and_missing_values(spark):
    at = lambda day: datetime(2026, 1, day, tzinfo=timezone.utc)
    day, schema = date(2026, 1, 1), "sale_id bigint, store_id string, customer_id string, product_id string, sale_date date, quantity int, price double, source_file string, ingested_at timestamp"
    rows = [
        (1, "S1", "C1", "P1", day, 1, 1.0, "a", at(1)), (1, "S1", "C1", "newest", day, 9, 9.0, "b", at(2)), (1, "S1", "C1", "P1", day, 1, 1.0, "a", None),
        (2, "S1", "C1", "P1", day, 1, 1.0, None, at(1)), (2, "S9", "C9", "first file", day, 9, 9.0, "z", at(1)),
        (3, "S1", "C1", "P1", day, None, 1.0, "a", at(1)), (3, "S9", "C1", "has quantity", day, 9, None, "a", at(1)),
        (4, None, "C1", "P1", day, 1, 1.0, "a", at(1)), (4, "S2", "C0", "P1", day, 1, 1.0, "a", at(1)), (4, "S1", "C9", "first store", day, 1, 1.0, "a", at(1)),
        (5, "S1", "C1", "twice", day, 1, 1.0, "a", None), (5, "S1", "C1", "twice", day, 1, 1.0, "a", None),
        (None, "S1", "C1", "no id", day, 1, 1.0, "a", at(1)), (None, "S1", "C1", "P1", day, 1, 1.0, "a", at(1)),
    ]
    landed = spark.createDataFrame(rows, schema)
    kept = ops.dedupe_latest_sale(landed)
    assert kept.schema == landed.schema
    assert {r.sale_id: r.product_id for r in kept.collect()} == {1: "newest", 2: "first file", 3: "has quantity", 4: "first store", 5: "twice", None: "P1"}
    assert kept.exceptAll(landed).count() == 0 and kept.count() == 6


def test_landing_file_check_reads_the_landing_rows_once(spark, sf001, capsys):
    plan = _plan(capsys, sales.landing_file_check(spark, sf001))
    assert plan.count("store_sales.parquet") == 1


def test_gold_audit_takes_the_row_count_of_the_silver_write(spark, sf001, tmp_path):
    bronze = sales.bronze_sales(spark, sf001)
    silver, rows = sales.refresh_silver(spark, bronze, str(tmp_path), "1")
    sales.refresh_gold(spark, silver, rows, str(tmp_path), "1")
    audit = {r.layer: r for r in spark.read.parquet(str(tmp_path / "layer_audit")).collect()}
    assert audit["Silver"].records_read == bronze.count()
    assert audit["Silver"].records_written == audit["Gold"].records_read == rows == silver.count() > 0


def test_landing_file_check_with_repeated_and_missing_names(spark):
    first, second = date(2026, 1, 2), date(2026, 1, 3)
    manifest = spark.createDataFrame(
        [("sales_001_20260101.csv", first), ("sales_001_20260101.csv", second), ("sales_001_20260102.csv", second), (None, first), (None, date(2026, 1, 4)), ("x.txt", None)],
        "source_file string, delivery_date date",
    )
    report = quality.check_landing_files(manifest, spark.range(1).selectExpr("1 AS expected_files"))
    found = {r.delivery_date: (r.file_count, r.repeated_names, r.bad_extension, r.wrong_date, r.status) for r in report.collect()}
    assert found == {first: (1, 0, 0, 0, "PASSED"), second: (2, 1, 0, 1, "FAILED"), None: (1, 0, 1, 0, "FAILED")}


def test_newest_copy_carries_each_column_once(spark, sf001):
    spark.conf.set("spark.sql.debug.maxToStringFields", 100)
    try:
        plan = ops.dedupe_latest_sale(sales.bronze_sales(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("isnull(source_file") == plan.count("isnull(price") == 1


def test_category_revenue_joins_products_with_sums(spark, sf001, capsys):
    assert "HashAggregate(keys=[product_id" in _plan(capsys, sales.category_revenue(spark, sf001))


def test_category_revenue_of_unknown_products(spark):
    silver = spark.createDataFrame(
        [("P1", 2, "1.10"), ("P1", 1, "2.00"), ("P2", 1, "4.00"), ("P3", 1, "8.00"), (None, None, None), ("P4", 1, "16.00")],
        "product_id string, quantity int, amount string",
    ).selectExpr("product_id", "quantity", "CAST(amount AS decimal(18,2)) AS sales_amount")
    products = spark.createDataFrame([(" p1", "toys"), ("P1", "Zoo"), ("P2", " TOYS "), ("P3", None), ("P4", " "), (None, "lost")], "product_id string, category string")
    found = {r.category: (str(r.total_revenue), r.total_quantity, r.total_orders) for r in ops.category_revenue(silver, products).collect()}
    assert found == {"TOYS": ("7.10", 4, 3), "UNKNOWN": ("24.00", 2, 3)}
