"""Rental warehouse jobs: bronze loads, silver models, wide table, snapshots, fact."""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.columns import ts_lit
from lakekit.operators import rental as ops
from lakekit.operators.incremental import incremental_append, upsert_by_key
from lakekit.operators.layers import select_where
from lakekit.operators.quality import data_test, expect_no_rows, require_passed
from lakekit.session import fresh_work_dir, store
from lakekit.sources.files import csv_load_lenient, table_overwrite
from lakekit.sources.tables import read_table, schema_of

log = logging.getLogger(__name__)

# Bookings before this instant arrive in the first delivery, the rest in the second.
SECOND_DELIVERY_FROM = datetime(2026, 4, 1, tzinfo=timezone.utc)


def booking_silver(spark: SparkSession, root: str) -> DataFrame:
    return upsert_by_key(None, ops.booking_silver(read_table(spark, root, "bookings")), ["booking_id"])


def listing_silver(spark: SparkSession, root: str) -> DataFrame:
    return upsert_by_key(None, ops.listing_silver(read_table(spark, root, "listings")), ["listing_id"])


def host_silver(spark: SparkSession, root: str) -> DataFrame:
    return upsert_by_key(None, ops.host_silver(read_table(spark, root, "hosts")), ["host_id"])


def rental_obt(spark: SparkSession, root: str) -> DataFrame:
    return ops.one_big_table(booking_silver(spark, root), listing_silver(spark, root), host_silver(spark, root))


def host_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.host_snapshot(read_table(spark, root, "hosts"))


def listing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.listing_snapshot(read_table(spark, root, "listings"))


def booking_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.booking_snapshot(read_table(spark, root, "bookings"))


def rental_fact(spark: SparkSession, root: str) -> DataFrame:
    return ops.star_fact(rental_obt(spark, root), listing_snapshot(spark, root), host_snapshot(spark, root))


def booking_host_as_of(spark: SparkSession, root: str) -> DataFrame:
    return ops.booking_host_as_of(booking_silver(spark, root), listing_silver(spark, root), host_snapshot(spark, root))


def booking_amount_test(spark: SparkSession, root: str) -> DataFrame:
    """Source bookings whose nightly amount is below 200 (a warning-level data test)."""
    return expect_no_rows(read_table(spark, root, "bookings"), F.col("booking_amount") < 200)


def multi_night_bookings(spark: SparkSession, root: str, multi_night: bool = True) -> DataFrame:
    nights = F.col("nights_booked")
    chosen = nights > 1 if multi_night else nights == 1
    return select_where(
        read_table(spark, root, "bookings"), ["booking_id", "listing_id", "booking_date", "nights_booked", "booking_amount"],
        chosen,
    )


def bookings_bronze_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Bronze bookings after two deliveries loaded by a created_at high-water mark."""
    work = fresh_work_dir(spark, "bookings_bronze")
    target = os.path.join(work, "bronze_bookings")
    bookings = read_table(spark, root, "bookings")
    split = F.col("booking_date") < ts_lit(SECOND_DELIVERY_FROM)
    first = incremental_append(None, bookings.where(split), "created_at")
    first.withColumn("load_run", F.lit(1)).write.mode("append").parquet(target)
    current = spark.read.parquet(target)
    second = incremental_append(current, bookings.where(~split), "created_at")
    second.withColumn("load_run", F.lit(2)).write.mode("append").parquet(target)
    return spark.read.parquet(target).withColumn("load_run", F.col("load_run").cast("int"))


# Columns of the dimensions cut out of the wide table, by their key and the time that orders copies.
DIMENSION_CUTS = {
    "booking_id": ("booking_created_at", ["booking_date", "booking_status"]),
    "listing_id": ("listing_created_at", ["property_type", "room_type", "city", "country", "price_per_night_tag"]),
    "host_id": ("host_created_at", ["host_name", "host_since", "is_superhost", "response_rate_quality"]),
}


def rental_dimension_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Write the booking, listing and host dimensions of the wide table; return the hosts."""
    work, obt = fresh_work_dir(spark, "rental_dimensions"), store(rental_obt(spark, root), "rental_wide")
    for key, (created, columns) in DIMENSION_CUTS.items():
        table_overwrite(ops.extract_dimension(obt, key, columns, created), f"{work}/{key}")
    return spark.read.parquet(f"{work}/host_id")


def rental_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Unique keys, missing values, broken references and the nightly amount, one row per test."""
    models = {
        "booking_silver": (store(booking_silver(spark, root), "tested"), "booking_id", ("listing_id", "listing_silver")),
        "listing_silver": (store(listing_silver(spark, root), "tested"), "listing_id", ("host_id", "host_silver")),
        "host_silver": (store(host_silver(spark, root), "tested"), "host_id", None),
    }
    tests = []
    for name, (rows, key, reference) in models.items():
        repeated = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        tests.append(data_test("unique", name, key, repeated))
        tests.append(data_test("not_null", name, key, rows.where(F.col(key).isNull())))
        if reference:
            column, parent = reference
            known = models[parent][0].select(F.col(column).alias("_known"))
            tests.append(data_test("not_null", name, column, rows.where(F.col(column).isNull())))
            broken = rows.where(F.col(column).isNotNull()).join(known, F.col(column) == F.col("_known"), "left_anti")
            tests.append(data_test("relationships", name, column, broken))
    tests.append(data_test("minimum_amount", "bookings", "booking_amount", booking_amount_test(spark, root), "WARNING"))
    return reduce(DataFrame.unionByName, tests)


def run_rental_data_tests(spark: SparkSession, root: str, work: str) -> str:
    """Write the data test results; a FAILED test fails the run, a WARNING does not."""
    path = f"{work}/rental_data_tests"
    rental_data_tests(spark, root).write.mode("overwrite").parquet(path)
    require_passed(spark.read.parquet(path), "rental data tests")
    return path


RENTAL_SOURCES = ["bookings", "listings", "hosts"]


def _sources(spark: SparkSession, root: str, source_format: str) -> dict[str, DataFrame]:
    """The three source tables, as Parquet tables or as headered CSV files loaded leniently."""
    if source_format == "csv":
        return {
            name: csv_load_lenient(spark, os.path.join(root, f"{name}.csv"), schema_of(name)) for name in RENTAL_SOURCES
        }
    return {name: read_table(spark, root, name) for name in RENTAL_SOURCES}


def run_rental_warehouse(spark: SparkSession, root: str, work: str, previous: dict[str, str] | None = None,
                         source_format: str = "parquet") -> dict[str, str]:
    """The rental models end to end, each table written in dependency order.

    Bronze tables are shared by all runs and append only rows newer than their
    high-water mark (the first run takes everything); the warning data test runs after bronze;
    silver models upsert by key into the previous silver state; the wide
    table, snapshots (rebuilt from every version bronze holds, so history
    survives across runs) and fact follow.  ``previous`` names the folders of
    the last run.  Rerunning on unchanged input leaves every table equal.
    Returns the folder of each table.
    """
    paths = {name: os.path.join(work, name) for name in (
        "bronze_bookings", "bronze_listings", "bronze_hosts", "silver_bookings", "silver_listings",
        "silver_hosts", "gold_obt", "dim_hosts", "dim_listings", "dim_bookings", "gold_fact",
    )}

    def prior(name: str) -> DataFrame | None:
        return spark.read.parquet(previous[name]) if previous else None

    sources = _sources(spark, root, source_format)
    for name in RENTAL_SOURCES:
        bronze = f"bronze_{name}"
        if previous:  # history stays where it is; only new rows are written
            paths[bronze] = previous[bronze]
        incremental_append(prior(bronze), sources[name], "created_at").write.mode("append").parquet(paths[bronze])
    bronze_b = spark.read.parquet(paths["bronze_bookings"])
    bronze_l = spark.read.parquet(paths["bronze_listings"])
    bronze_h = spark.read.parquet(paths["bronze_hosts"])
    warnings = expect_no_rows(bronze_b, F.col("booking_amount") < 200).count()
    if warnings:
        log.warning("booking amount test: %d bookings below 200 per night", warnings)
    upsert_by_key(prior("silver_bookings"), ops.booking_silver(bronze_b), ["booking_id"]).write.mode(
        "overwrite").parquet(paths["silver_bookings"])
    upsert_by_key(prior("silver_listings"), ops.listing_silver(bronze_l), ["listing_id"]).write.mode(
        "overwrite").parquet(paths["silver_listings"])
    upsert_by_key(prior("silver_hosts"), ops.host_silver(bronze_h), ["host_id"]).write.mode(
        "overwrite").parquet(paths["silver_hosts"])
    silver_b = spark.read.parquet(paths["silver_bookings"])
    silver_l = spark.read.parquet(paths["silver_listings"])
    silver_h = spark.read.parquet(paths["silver_hosts"])
    ops.one_big_table(silver_b, silver_l, silver_h).write.mode("overwrite").parquet(paths["gold_obt"])
    ops.host_snapshot(bronze_h).write.mode("overwrite").parquet(paths["dim_hosts"])
    ops.listing_snapshot(bronze_l).write.mode("overwrite").parquet(paths["dim_listings"])
    ops.booking_snapshot(bronze_b).write.mode("overwrite").parquet(paths["dim_bookings"])
    fact = ops.star_fact(
        spark.read.parquet(paths["gold_obt"]),
        spark.read.parquet(paths["dim_listings"]),
        spark.read.parquet(paths["dim_hosts"]),
    )
    fact.write.mode("overwrite").parquet(paths["gold_fact"])
    return paths


def rental_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole rental job; returns the booking fact it wrote."""
    paths = run_rental_warehouse(spark, root, fresh_work_dir(spark, "rental_warehouse"))
    return spark.read.parquet(paths["gold_fact"])
