"""Governed ingestion: validated feeds with quarantine, customer and transaction
layers, and secure views for explicit principals.

Feeds depend on each other through *accepted* keys: stores need accepted
employees as managers, orders need accepted customers and stores, payments
need accepted orders and customers.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions import masks
from lakekit.functions.columns import strip
from lakekit.operators import customers as cust
from lakekit.operators import ingest
from lakekit.operators.dedupe import pick_one_per_key, row_order_key
from lakekit.operators.quality import check_primary_key
from lakekit.operators.rules import REASON, CascadeResult
from lakekit.session import fresh_work_dir
from lakekit.sources.files import csv_scan_typed
from lakekit.sources.tables import read_table, schema_of

AS_OF = date(2026, 6, 30)
RUN_TS = datetime(2026, 7, 1, 1, 0, 0, tzinfo=timezone.utc)

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "customer_type", "status", "state", "country",
    "registration_date", "created_at",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "subcategory", "unit_cost", "selling_price", "tax_rate",
    "product_status",
]
EMPLOYEE_COLUMNS = [
    "employee_id", "first_name", "last_name", "email", "department", "job_title", "manager_id",
    "employment_status", "employment_type", "annual_salary", "joining_date",
]
STORE_COLUMNS = [
    "store_id", "store_name", "store_type", "city", "state", "postal_code", "region", "manager_id",
    "opening_date", "store_status",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "store_id", "product_id", "order_date", "total_amount", "payment_method",
    "order_status",
]
PAYMENT_COLUMNS = [
    "payment_id", "order_id", "customer_id", "payment_method", "payment_status", "transaction_amount", "currency",
    "transaction_timestamp", "card_last4",
]


class GovernedFeeds:
    """The validated feeds of one run, each validated once and stored.

    A feed's result is materialized the first time it is needed, so the
    payments feed reuses the stored order, customer and store results rather
    than re-validating them inside its own plan.
    """

    def __init__(self, spark: SparkSession, root: str, source_format: str = "parquet"):
        self.spark = spark
        self.root = root
        self.source_format = source_format
        self._done: dict[str, CascadeResult] = {}

    def _get(self, name: str, build) -> CascadeResult:
        if name not in self._done:
            self._done[name] = build().materialize()
        return self._done[name]

    def raw(self, table: str) -> DataFrame:
        """A feed as delivered: a Parquet table, or a headered CSV file read with its declared schema."""
        if self.source_format == "csv":
            return csv_scan_typed(self.spark, os.path.join(self.root, f"{table}.csv"), schema_of(table))
        return read_table(self.spark, self.root, table)

    def customers(self) -> CascadeResult:
        return self._get("customers", lambda: ingest.ingest_customers(self.raw("shoppers")))

    def products(self) -> CascadeResult:
        return self._get("products", lambda: ingest.ingest_products(self.raw("products")))

    def employees(self) -> CascadeResult:
        return self._get("employees", lambda: ingest.ingest_employees(self.raw("staff"), AS_OF))

    def stores(self) -> CascadeResult:
        return self._get(
            "stores",
            lambda: ingest.ingest_stores(self.raw("stores"), self.employees().accepted.select("employee_id"), AS_OF),
        )

    def orders(self) -> CascadeResult:
        return self._get(
            "orders",
            lambda: ingest.ingest_orders(
                self.raw("shop_orders"),
                self.customers().accepted.select("customer_id"),
                self.stores().accepted.select("store_id"),
            ),
        )

    def payments(self) -> CascadeResult:
        return self._get(
            "payments",
            lambda: ingest.ingest_payments(
                self.raw("payments"), self.orders().accepted, self.customers().accepted.select("customer_id")
            ),
        )


def _customers(spark: SparkSession, root: str) -> CascadeResult:
    return GovernedFeeds(spark, root).customers()


def _employees(spark: SparkSession, root: str) -> CascadeResult:
    return GovernedFeeds(spark, root).employees()


def _orders(spark: SparkSession, root: str) -> CascadeResult:
    return GovernedFeeds(spark, root).orders()


def _payments(spark: SparkSession, root: str) -> CascadeResult:
    return GovernedFeeds(spark, root).payments()


def _loaded(spark: SparkSession, root: str, feed: str, table: str, columns: list[str]) -> DataFrame:
    """Load one feed and return the rows it wrote.

    Accepted rows go to the feed's bronze table and the others, with their reason, to its
    quarantine table; the ingestion audit gets the counts.
    """
    feeds, work = GovernedFeeds(spark, root), fresh_work_dir(spark, f"{feed}_ingest")
    result = getattr(feeds, feed)()
    result.accepted.write.mode("append").parquet(f"{work}/bronze")
    result.quarantined.write.mode("append").parquet(f"{work}/quarantine")
    ingest.ingestion_audit([(f"{feed.rstrip('s')}_ingestion", feeds.raw(table), result)]).write.mode("append").parquet(f"{work}/audit")
    return spark.read.parquet(f"{work}/bronze", f"{work}/quarantine").select(*columns, REASON)


def customer_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "customers", "shoppers", CUSTOMER_COLUMNS)


def product_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "products", "products", PRODUCT_COLUMNS)


def employee_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "employees", "staff", EMPLOYEE_COLUMNS)


def store_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "stores", "stores", STORE_COLUMNS)


def order_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "orders", "shop_orders", ORDER_COLUMNS)


def payment_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "payments", "payments", PAYMENT_COLUMNS)


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    f = GovernedFeeds(spark, root)
    feeds = [
        ("customer_ingestion", f.raw("shoppers"), f.customers()),
        ("product_ingestion", f.raw("products"), f.products()),
        ("employee_ingestion", f.raw("staff"), f.employees()),
        ("store_ingestion", f.raw("stores"), f.stores()),
        ("order_ingestion", f.raw("shop_orders"), f.orders()),
        ("payment_ingestion", f.raw("payments"), f.payments()),
    ]
    return ingest.ingestion_audit(feeds)


def payment_order_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose amount differs from the total of the order they pay."""
    orders = read_table(spark, root, "shop_orders")
    keyed = orders.withColumn("_order_key", strip("order_id"))
    one = pick_one_per_key(keyed, ["_order_key"], row_order_key(orders), tie_break_all_columns=False).select(
        "_order_key", "total_amount"
    )
    pays = read_table(spark, root, "payments")
    joined = pays.join(one, strip(pays["order_id"]) == one["_order_key"], "inner")
    return joined.where(
        F.col("transaction_amount").isNotNull() & F.col("total_amount").isNotNull()
        & (F.col("transaction_amount") != F.col("total_amount"))
    ).select(
        "payment_id", "order_id", "transaction_amount", "total_amount",
        (F.col("transaction_amount") - F.col("total_amount")).cast("decimal(18,2)").alias("difference"),
    )


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Order rows breaking the order_id key: NULL keys and every row of a repeated key."""
    return check_primary_key(read_table(spark, root, "shop_orders"), ["order_id"])


def customer_silver(spark: SparkSession, root: str) -> DataFrame:
    return cust.clean_customers(_customers(spark, root).accepted, RUN_TS).select(*cust.CUSTOMER_SILVER_COLUMNS)


def transaction_silver(spark: SparkSession, root: str) -> DataFrame:
    return cust.clean_transactions(read_table(spark, root, "payments"), RUN_TS)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_360(customer_silver(spark, root), transaction_silver(spark, root))


def transaction_gold(spark: SparkSession, root: str) -> DataFrame:
    return cust.transaction_calendar(transaction_silver(spark, root))


def customer_secure_view(spark: SparkSession, root: str) -> DataFrame:
    """Customers as a non-admin analyst sees them: email, phone and birth date masked."""
    p = masks.Principal.of("analyst.one", "data_analysts")
    silver = customer_silver(spark, root)
    return silver.select(
        "customer_id", "first_name", "last_name",
        masks.mask_email("email", p).alias("email"),
        masks.mask_phone("phone", p).alias("phone"),
        masks.mask_date_of_birth("date_of_birth", p).alias("date_of_birth"),
        "country",
    )


def employee_secure_view(spark: SparkSession, root: str) -> DataFrame:
    """Employees as an HR operations analyst sees them."""
    p = masks.Principal.of("hr.analyst", "hr_operations", "hr_analysts")
    accepted = _employees(spark, root).accepted
    visible = accepted.where(masks.visible_by_group("department", masks.DEPARTMENT_GROUPS, p))
    return visible.select(
        masks.mask_customer_id("employee_id", p).alias("employee_reference"),
        masks.mask_email("email", p).alias("email"),
        "department", "job_title",
        masks.mask_salary("annual_salary", p).alias("annual_salary"),
        "manager_id", "joining_date", "employment_status",
    )


def payment_secure_view(spark: SparkSession, root: str) -> DataFrame:
    """Payments as an India finance analyst sees them."""
    p = masks.Principal.of("finance.analyst", "finance_india", "finance_analysts")
    accepted = _payments(spark, root).accepted
    visible = accepted.where(masks.visible_by_group("country", masks.COUNTRY_GROUPS, p))
    return visible.select(
        "payment_id", "order_id",
        masks.mask_customer_id("customer_id", p).alias("customer_id"),
        "payment_method", "payment_status",
        masks.mask_financial_amount("transaction_amount", p).alias("transaction_amount"),
        "currency",
        masks.mask_card_last4("card_last4", p).alias("card_last4"),
        "country",
    )


def order_region_view(spark: SparkSession, root: str) -> DataFrame:
    """Orders visible to a western sales group."""
    p = masks.Principal.of("sales.rep", "sales_west")
    accepted = _orders(spark, root).accepted
    return accepted.where(masks.visible_by_group("region", masks.REGION_GROUPS, p)).select(
        "order_id", "customer_id", "store_id", "order_date", "total_amount", "order_status", "region"
    )
