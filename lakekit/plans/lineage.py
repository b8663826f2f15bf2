"""The lineage registry built from what jobs declare, and walks over it.

This library's own jobs declare which tables they read and write and how key columns
derive.  Their column edges take the classification of their source column from a
profile of the source tables, so the registry marks where sensitive data flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.operators import governance as gov
from lakekit.operators import lineage as ops
from lakekit.plans.governance import column_tags
from lakekit.sources.tables import read_table

# (pipeline, source table, target table, transformation, [(source column, target column), ...])
JOB_LINEAGE = [
    ("retail_sales_bronze", "store_sales", "bronze_sales", "INGEST",
     [("sale_id", "sale_id"), ("customer_id", "customer_id"), ("price", "price"), ("quantity", "quantity")]),
    ("retail_sales_silver", "bronze_sales", "silver_sales", "CLEANSE",
     [("sale_id", "sale_id"), ("customer_id", "customer_id"), ("price", "sales_amount"),
      ("quantity", "sales_amount")]),
    ("retail_sales_gold", "silver_sales", "gold_daily_sales", "AGGREGATE",
     [("sales_amount", "total_revenue"), ("sale_id", "total_orders"), ("customer_id", "unique_customers")]),
    ("customer_ingest", "shoppers", "bronze_customers", "VALIDATE",
     [("customer_id", "customer_id"), ("email", "email"), ("phone", "phone")]),
    ("customer_silver", "bronze_customers", "silver_customers", "CLEANSE",
     [("customer_id", "customer_id"), ("email", "email"), ("phone", "phone")]),
    ("payment_ingest", "payments", "bronze_payments", "VALIDATE",
     [("payment_id", "payment_id"), ("transaction_amount", "transaction_amount"), ("card_last4", "card_last4")]),
    ("transaction_silver", "payments", "silver_transactions", "CLEANSE",
     [("payment_id", "transaction_id"), ("transaction_amount", "amount"), ("customer_id", "customer_id")]),
    ("customer_360", "silver_customers", "gold_customer_360", "AGGREGATE",
     [("customer_id", "customer_id"), ("email", "email")]),
    ("customer_360", "silver_transactions", "gold_customer_360", "AGGREGATE",
     [("amount", "total_spend"), ("customer_id", "customer_id")]),
    ("order_ingest", "shop_orders", "bronze_orders", "VALIDATE",
     [("order_id", "order_id"), ("total_amount", "total_amount")]),
    ("rental_bronze", "bookings", "bronze_bookings", "INGEST", [("booking_id", "booking_id")]),
    ("rental_silver", "bronze_bookings", "silver_bookings", "CLEANSE",
     [("booking_amount", "total_amount"), ("nights_booked", "total_amount")]),
    ("rental_gold", "silver_bookings", "gold_obt", "JOIN", [("total_amount", "total_amount")]),
    ("rental_gold", "gold_obt", "gold_fact", "MODEL", [("total_amount", "total_amount")]),
]
# Source tables whose columns are profiled to classify column edges.
PROFILED_SOURCES = ["store_sales", "shoppers", "payments", "shop_orders", "bookings"]


def declarations(spark: SparkSession) -> DataFrame:
    rows = [
        (p, s, t, kind, [(a, b) for a, b in cols]) for p, s, t, kind, cols in JOB_LINEAGE
    ]
    return spark.createDataFrame(
        rows,
        "pipeline_name string, source_table string, target_table string, transformation_type string, "
        "columns array<struct<source_column: string, target_column: string>>",
    )


def source_classes(spark: SparkSession, root: str) -> DataFrame:
    profiles = [gov.profile_table(read_table(spark, root, t), t) for t in PROFILED_SOURCES]
    profile = profiles[0]
    for p in profiles[1:]:
        profile = profile.unionByName(p)
    return gov.classify_columns(profile)


def lineage_registration(spark: SparkSession, root: str) -> DataFrame:
    """The lineage registry after registering what every job has declared."""
    return ops.register_lineage(None, ops.registry_from_records(read_table(spark, root, "lineage_records")))


def lineage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every table and column downstream of the customer feed, with its least depth."""
    return ops.lineage_impact(lineage_registration(spark, root), ["shoppers"], "downstream")


def unmasked_column_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Columns that receive sensitive values of the governed tables unmasked."""
    tags = column_tags(spark, root).where("masking_required").select("table_name", "column_name", "classification")
    return ops.unmasked_exposure(tags, lineage_registration(spark, root))
