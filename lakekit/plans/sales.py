"""Nightly retail sales jobs: bronze, silver, gold, marts and the check suite.

Every function here takes a session and the lakehouse root folder and returns
a lazy DataFrame; nothing runs until the caller acts on it.  The business day
being closed is ``AS_OF``; ``RUN_TS`` stamps rows written by the run.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import record_hash, std_upper, ts_lit
from lakekit.operators import drift, quality
from lakekit.operators import sales as ops
from lakekit.operators.incremental import merge_on_change, upsert_by_key
from lakekit.operators.layers import layer_audit
from lakekit.operators.partitions import merge_partitions, write_by_partition
from lakekit.operators.reach import daily_reach, rolling_reach
from lakekit.sources.files import cluster_rewrite, counted_overwrite, partitioned_write, report_export
from lakekit.sources.folders import children, exists
from lakekit.sources.tables import read_table, table_path
from lakekit.session import fresh_work_dir, store
from lakekit.streaming.bronze import bronze_rows, quarantine_rows, stream_bronze_split

AS_OF = date(2026, 6, 30)
RUN_TS = datetime(2026, 7, 1, 1, 0, 0, tzinfo=timezone.utc)
FIRST_BUSINESS_DAY = date(2026, 1, 1)
LAST_BUSINESS_DAY = date(2026, 6, 30)
PIPELINE_NAME = "Retail Batch Pipeline"


def bronze_sales(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows that parsed, with their raw values."""
    return ops.parsed_rows(read_table(spark, root, "store_sales"))


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.silver_sales(bronze_sales(spark, root), AS_OF, RUN_TS)


def gold_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_sales_summary(silver_sales(spark, root))


def sales_silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales lines as written: newest copy per sale, cleaned, valid, with line amounts."""
    work = fresh_work_dir(spark, "sales_silver")
    silver, _ = refresh_silver(spark, bronze_sales(spark, root), work, "1")
    return silver.select(*ops.SILVER_COLUMNS)


def sales_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales KPIs from silver, as written to the gold table."""
    work = fresh_work_dir(spark, "sales_gold")
    silver = store(silver_sales(spark, root), "silver")
    return refresh_gold(spark, silver, silver.count(), work, "1")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_revenue(silver_sales(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_revenue(silver_sales(spark, root), read_table(spark, root, "products"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_products(silver_sales(spark, root), 10)


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_stores(silver_sales(spark, root), 10)


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_trend(silver_sales(spark, root))


def customer_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_growth(silver_sales(spark, root))


def sales_daily_approx_distinct(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_approx_distinct(silver_sales(spark, root))


def null_check(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of the raw sales rows against the per-column thresholds."""
    return quality.check_nulls(read_table(spark, root, "store_sales"), quality.sales_null_thresholds())


def duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    summary, _ = quality.check_duplicates(read_table(spark, root, "store_sales"), ["sale_id"], 0.0)
    return summary


def business_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_business_rules(silver_sales(spark, root), AS_OF)


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """The sales table as it is stored, not as its readers declare it, against its declared columns."""
    return quality.check_schema(spark, spark.read.parquet(table_path(root, "store_sales")), quality.SALES_SCHEMA)


def repeated_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated primary key of the raw sales, customer and product feeds, with its number of rows."""
    reports = []
    for table, key in (("store_sales", "sale_id"), ("shoppers", "customer_id"), ("products", "product_id")):
        _, repeated = quality.check_duplicates(read_table(spark, root, table), [key])
        reports.append(repeated.select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), F.col("occurrences").alias("duplicate_count")
        ))
    return reduce(DataFrame.unionByName, reports)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def layer_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    bronze = bronze_sales(spark, root)
    silver = silver_sales(spark, root)
    gold = gold_daily(spark, root)
    b2s = quality.reconcile_counts(_count(bronze), _count(silver), "BRONZE_TO_SILVER")
    s2g = quality.reconcile_counts(
        _count(silver), gold.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("n")), "SILVER_TO_GOLD"
    )
    return b2s.unionByName(s2g)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_sales(spark, root)
    return quality.reconcile_revenue(silver, "sales_amount", gold_daily(spark, root), "total_revenue")


def landing_file_check(spark: SparkSession, root: str) -> DataFrame:
    manifest = quality.landing_manifest(read_table(spark, root, "store_sales"))
    expected = read_table(spark, root, "stores").agg(F.count_distinct("store_id").alias("expected_files"))
    return quality.check_landing_files(manifest, expected)


def file_arrival_check(spark: SparkSession, root: str) -> DataFrame:
    expected = quality.expected_store_files(read_table(spark, root, "stores"), FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY)
    return quality.check_file_arrival(expected, read_table(spark, root, "store_sales").select("source_file"))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales whose customer or product is missing from its master table."""
    silver = silver_sales(spark, root)
    customers = read_table(spark, root, "shoppers").select(std_upper("customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    ).distinct()
    products = read_table(spark, root, "products").select(std_upper("product_id").alias("product_id")).where(
        F.col("product_id").isNotNull()
    ).distinct()
    flagged = (
        silver.select("sale_id", "customer_id", "product_id")
        .join(customers.withColumn("_c", F.lit(True)), "customer_id", "left")
        .join(products.withColumn("_p", F.lit(True)), "product_id", "left")
    )
    return flagged.select(
        "sale_id",
        "customer_id",
        "product_id",
        F.col("_c").isNull().alias("customer_missing"),
        F.col("_p").isNull().alias("product_missing"),
    ).where(F.col("customer_missing") | F.col("product_missing"))


def sales_nightly_validation(spark: SparkSession, root: str) -> DataFrame:
    return nightly_validation_suite(spark, root, stop_on_failure=True)


def nightly_validation_suite(spark: SparkSession, root: str, stop_on_failure: bool = True,
                             silver: DataFrame | None = None, bronze: DataFrame | None = None) -> DataFrame:
    """Run the nightly checks in their fixed order and return one row per check run.

    Critical checks (file, schema, duplicate, business, reconciliation) count in
    order; with ``stop_on_failure`` the first FAILED one ends the critical
    part.  The NULL check always comes last and never stops the run.  All checks of
    silver share one pass over it; only single-row results pass through the Spark driver.

    ``silver`` and ``bronze`` are the written tables to check; without them both are
    built from the landing rows.
    """
    silver = silver_sales(spark, root) if silver is None else silver
    bronze = bronze_sales(spark, root) if bronze is None else bronze
    found = quality.check_table(silver, "sale_id", quality.sales_rules(AS_OF), ops.SALES_VALUE_COLUMNS).first()

    def failures(report: DataFrame, failed: Column) -> int:
        return report.agg(F.count_if(failed)).first()[0]

    critical = [
        (1, "FILE", lambda: failures(landing_file_check(spark, root), F.col("status") == quality.FAILED)),
        (2, "SCHEMA", lambda: failures(report := schema_check(spark, root), quality.schema_failures(report))),
        (3, "DUPLICATE", lambda: found["repeated_keys"]),
        (4, "BUSINESS", lambda: found["violations"]),
        (5, "RECONCILIATION", lambda: abs(bronze.count() - found["rows"])),
    ]
    rows = []
    for order, name, check in critical:
        failed = check()
        rows.append((order, name, quality.FAILED if failed else quality.PASSED, failed))
        if stop_on_failure and failed:
            break
    failed = found["columns_with_nulls"]
    rows.append((6, "NULL", quality.FAILED if failed else quality.PASSED, failed))
    return spark.createDataFrame(
        rows, "check_order int, validation_name string, status string, failed_records bigint"
    )


def sales_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Silver written as year/month/day folders with dynamic overwrite, read back."""
    out = fresh_work_dir(spark, "sales_partitioned")
    silver = silver_sales(spark, root).select(
        "sale_id", "store_id", "customer_id", "product_id", "sale_date", "quantity", "price", "sales_amount"
    )
    partitioned_write(silver, out, "sale_date", spread_by=["sale_id"])
    back = spark.read.parquet(out)
    return back.select(
        "sale_id", "store_id", "customer_id", "product_id", "sale_date", "quantity", "price", "sales_amount",
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
    )


def sales_cluster_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Silver compacted and range-clustered by sale_id and store_id, read back."""
    out = fresh_work_dir(spark, "sales_clustered")
    silver = silver_sales(spark, root).select(
        "sale_id", "store_id", "customer_id", "product_id", "sale_date", "quantity", "price", "sales_amount"
    )
    cluster_rewrite(silver, out, ["sale_id", "store_id"])
    return spark.read.parquet(out)


def _previous(spark: SparkSession, table: str, run_id: str) -> DataFrame | None:
    """The state of a table after the last finished run before ``run_id``; runs are ordered by id."""
    done = [v for v in children(spark, table) if v < run_id and exists(spark, f"{table}/{v}/_SUCCESS")]
    return spark.read.parquet(f"{table}/{done[-1]}") if done else None


def refresh_silver(spark: SparkSession, bronze: DataFrame, work: str, run_id: str) -> tuple[DataFrame, int]:
    """Merge silver rows built from all of bronze into the state of the run before, and audit it.

    A sale is touched only when its record hash changed; nothing is deleted.  Returns the
    table and its number of rows.
    """
    started = datetime.now(timezone.utc)
    new = ops.silver_sales(bronze, AS_OF, RUN_TS).withColumn("record_hash", record_hash(ops.SALES_VALUE_COLUMNS))
    merged = merge_on_change(
        _previous(spark, f"{work}/silver_sales", run_id), new, ["sale_id"], "record_hash",
        ["store_id", "customer_id", "product_id", "sale_date", "quantity", "price", "sales_amount",
         "processing_timestamp", "record_status"],
    )
    written, read = counted_overwrite(merged, f"{work}/silver_sales/{run_id}"), bronze.count()
    _audit(spark, work, run_id, "Silver", started, read, written, max(0, read - written))
    return spark.read.parquet(f"{work}/silver_sales/{run_id}"), written


def refresh_gold(spark: SparkSession, silver: DataFrame, silver_rows: int, work: str, run_id: str) -> DataFrame:
    """Upsert the daily KPIs of silver into gold; impossible KPIs fail the run before gold is written.

    ``silver_rows`` is the number of rows in ``silver``, for the audit.
    """
    started = datetime.now(timezone.utc)
    new = store(ops.daily_sales_summary(silver), "gold-new")
    quality.require_passed(ops.kpi_violations(new).select(F.lit(quality.FAILED).alias("status")), "gold KPI check")
    table = f"{work}/gold_daily_sales"
    written = counted_overwrite(upsert_by_key(_previous(spark, table, run_id), new, ["sale_date"]), f"{table}/{run_id}")
    _audit(spark, work, run_id, "Gold", started, silver_rows, written, 0)  # aggregated rows are no rejects
    return spark.read.parquet(f"{table}/{run_id}")


def _audit(spark: SparkSession, work: str, run_id: str, layer: str, started: datetime, read: int, written: int, rejected: int) -> None:
    row = layer_audit(spark, run_id, PIPELINE_NAME, layer, started, datetime.now(timezone.utc), read, written, rejected=rejected)
    row.write.mode("overwrite").parquet(f"{work}/layer_audit/layer={layer}/run_id={run_id}")


def run_sales_medallion(spark: SparkSession, root: str, work: str, run_id: str = "nightly",
                        landing: DataFrame | None = None) -> dict[str, str]:
    """The nightly batch end to end: bronze, silver merge, gold KPI check and upsert, checks, audits, reports.

    ``landing`` is the delivery of this run, by default the whole landing table.  Bronze
    takes its rows in a folder per run, rows that did not parse go to quarantine.  Silver
    is built from all of bronze and merged into the state of the run before by record
    hash, so unchanged rows keep their first-ingestion metadata; gold upserts by day.
    The checks read the tables just written.  Run ids order the runs; repeating a run
    replaces what it wrote and changes no table.
    """
    landing = read_table(spark, root, "store_sales") if landing is None else landing
    this_run, started = f"run_id={run_id}", datetime.now(timezone.utc)
    written = counted_overwrite(bronze_rows(landing, PIPELINE_NAME), f"{work}/bronze_sales/{this_run}")
    rejected = counted_overwrite(quarantine_rows(landing), f"{work}/quarantine/{this_run}")
    _audit(spark, work, run_id, "Bronze", started, written + rejected, written, rejected)

    # Later runs are left out when an earlier one is repeated.  Folders are compared by name, as a run id may look like a number.
    runs = [f"{work}/bronze_sales/{name}" for name in children(spark, f"{work}/bronze_sales") if "run_id=" < name <= this_run]
    bronze = spark.read.parquet(*runs).select(*ops.RAW_SALES_COLUMNS)
    silver, silver_rows = refresh_silver(spark, bronze, work, run_id)
    refresh_gold(spark, silver, silver_rows, work, run_id)

    results = store(nightly_validation_suite(spark, root, silver=silver, bronze=bronze), "validation")
    results.write.mode("overwrite").parquet(f"{work}/validation_audit/{this_run}")
    _, repeated = quality.check_duplicates(bronze, ["sale_id"])
    repeated.write.mode("overwrite").option("header", True).csv(f"{work}/reports/repeated_keys")
    report_export(results, f"{work}/reports/validation_csv", "csv")
    report_export(results, f"{work}/reports/validation_json", "json")
    report_export(quality.quality_score(results), f"{work}/reports/quality_score", "json")
    return {"bronze": f"{work}/bronze_sales", "silver": f"{work}/silver_sales/{run_id}", "gold": f"{work}/gold_daily_sales/{run_id}",
            "audit": f"{work}/layer_audit", "validation": f"{work}/validation_audit", "repeated_keys": f"{work}/reports/repeated_keys"}


# Sales that arrive before this instant are the first delivery, the rest the second.
SECOND_DELIVERY_FROM = datetime(2026, 4, 1, tzinfo=timezone.utc)


def sales_nightly_run(spark: SparkSession, root: str) -> DataFrame:
    """The gold table after two nights: the job runs on two successive deliveries into the same tables."""
    work, landing = fresh_work_dir(spark, "sales_nightly"), read_table(spark, root, "store_sales")
    first = F.coalesce(F.col("ingested_at") < ts_lit(SECOND_DELIVERY_FROM), F.lit(False))
    run_sales_medallion(spark, root, work, "night-1", landing.where(first))
    return spark.read.parquet(run_sales_medallion(spark, root, work, "night-2", landing.where(~first))["gold"])


def sales_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales as left by draining the landing rows as a stream."""
    paths = stream_bronze_split(spark, root, fresh_work_dir(spark, "sales_bronze"), PIPELINE_NAME)
    return spark.read.parquet(paths["bronze"]).drop("batch_id")


# Sales that arrive from this instant on are the delivery of the closing week.
CLOSING_WEEK_FROM = datetime(2026, 6, 24, tzinfo=timezone.utc)


def sales_partition_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the closing week's delivery into silver stored by day, and report the days it rewrote."""
    path, bronze = fresh_work_dir(spark, "silver_by_day"), bronze_sales(spark, root)
    early = F.col("ingested_at") < ts_lit(CLOSING_WEEK_FROM)
    write_by_partition(ops.silver_sales(bronze.where(early), AS_OF, RUN_TS), path, "sale_date", "sale_id")
    batch = store(ops.silver_sales(bronze.where(~early), AS_OF, RUN_TS), "silver-delivery")
    report = store(merge_partitions(spark, path, batch, "sale_id", "sale_date", ops.SALES_VALUE_COLUMNS), "merged-days")
    revenue = spark.read.schema(batch.schema).parquet(path).join(F.broadcast(report.select("sale_date")), "sale_date").groupBy("sale_date").agg(
        F.sum("sales_amount").alias("revenue")
    )
    return report.join(revenue, "sale_date", "left").select(
        *report.columns, F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue_after")
    )


def refresh_reach(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Store the daily results of the days in ``silver``, and return the moving figures of all stored days."""
    daily = daily_reach(silver)
    write_by_partition(daily, path, "sale_date", "sale_rows")
    return rolling_reach(spark.read.schema(daily.schema).parquet(path))


def rolling_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate customers of the last 28 days and of the month so far, for every day with sales."""
    return refresh_reach(spark, silver_sales(spark, root), fresh_work_dir(spark, "daily_reach"))


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Load all store files into one table, whatever their column types, and report the types found per column."""
    work = fresh_work_dir(spark, "landing_files")
    cells = drift.file_cells(read_table(spark, root, "store_sales"), ops.SALES_VALUE_COLUMNS)
    drift.type_drift(cells).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    merged = {r["column_name"]: r["merged_type"] for r in report.select("column_name", "merged_type").distinct().collect()}  # one row per column
    drift.load_merged(cells, merged).write.parquet(f"{work}/sales")
    return report
