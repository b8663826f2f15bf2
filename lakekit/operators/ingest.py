"""Rule sets of the governed feeds (customers, products, employees, stores,
orders, payments) for the rule cascade, and the per-batch ingestion audit.

Each loader standardizes its feed, then applies its rules in the listed
order.  Reference rules point at the keys *accepted* by the parent feed's own
loader, so a rejected customer also rejects its orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import EMAIL_PATTERN, date_lit
from lakekit.operators.rules import (
    REASON,
    CascadeResult,
    CustomRule,
    DuplicateRule,
    ReferenceRule,
    RowRule,
    not_in,
    not_matching,
    required,
    run_cascade,
    standardize,
)

# Allowed values of the enumerated feed columns.
PRODUCT_STATUSES = ["ACTIVE", "INACTIVE", "DISCONTINUED", "COMING_SOON"]
DEPARTMENTS = [
    "ENGINEERING", "DATA", "FINANCE", "HR", "SALES", "MARKETING", "OPERATIONS", "SECURITY", "LEGAL", "PROCUREMENT",
]
EMPLOYMENT_STATUSES = ["ACTIVE", "INACTIVE", "ON_LEAVE", "TERMINATED"]
EMPLOYMENT_TYPES = ["FULL_TIME", "PART_TIME", "CONTRACT", "TEMPORARY", "INTERN"]
STORE_TYPES = ["RETAIL", "OUTLET", "EXPRESS", "WAREHOUSE", "FRANCHISE"]
REGIONS = ["NORTH", "SOUTH", "EAST", "WEST", "CENTRAL"]
STORE_STATUSES = ["ACTIVE", "INACTIVE", "TEMPORARILY_CLOSED", "UNDER_RENOVATION"]
ORDER_STATUSES = ["CREATED", "PROCESSING", "COMPLETED", "CANCELLED", "REFUNDED"]
PAYMENT_METHODS = ["CREDIT_CARD", "DEBIT_CARD", "UPI", "NET_BANKING", "WALLET", "CASH"]
PAYMENT_STATUSES = ["INITIATED", "AUTHORIZED", "CAPTURED", "FAILED", "REFUNDED", "CANCELLED"]
CURRENCIES = ["INR", "USD", "EUR", "GBP"]


def ingest_customers(raw: DataFrame) -> CascadeResult:
    df = standardize(raw, upper=("state", "customer_type", "status"))
    return run_cascade(df, [
        required(["customer_id", "first_name", "last_name", "registration_date"],
                 ["customer_id", "first_name", "last_name"]),
        DuplicateRule("DUPLICATE_CUSTOMER_ID", ["customer_id"]),
    ])


def ingest_products(raw: DataFrame) -> CascadeResult:
    df = standardize(raw, upper=("category", "subcategory", "product_status"))
    return run_cascade(df, [
        required(["product_id", "product_name", "category", "unit_cost", "selling_price", "product_status"],
                 ["product_id", "product_name", "category"]),
        RowRule("NEGATIVE_PRICE", (F.col("unit_cost") < 0) | (F.col("selling_price") < 0)),
        RowRule("INVALID_TAX_RATE", (F.col("tax_rate") < 0) | (F.col("tax_rate") > 100)),
        not_in("product_status", PRODUCT_STATUSES, "INVALID_PRODUCT_STATUS"),
        DuplicateRule("DUPLICATE_PRODUCT_ID", ["product_id"]),
        RowRule("SELLING_PRICE_BELOW_COST", F.col("selling_price") < F.col("unit_cost")),
    ])


def ingest_employees(raw: DataFrame, as_of: date | str) -> CascadeResult:
    df = standardize(raw, upper=("department", "employment_status", "employment_type"), lower=("email",))
    return run_cascade(df, [
        required(
            ["employee_id", "first_name", "last_name", "email", "department", "job_title",
             "employment_status", "employment_type", "joining_date"],
            ["employee_id", "first_name", "last_name", "email"],
        ),
        not_matching("email", EMAIL_PATTERN, "INVALID_EMAIL_FORMAT"),
        not_matching("employee_id", r"^EMP[0-9]{6}$", "INVALID_EMPLOYEE_ID"),
        not_in("department", DEPARTMENTS, "INVALID_DEPARTMENT"),
        not_in("employment_status", EMPLOYMENT_STATUSES, "INVALID_EMPLOYMENT_STATUS"),
        not_in("employment_type", EMPLOYMENT_TYPES, "INVALID_EMPLOYMENT_TYPE"),
        RowRule("INVALID_ANNUAL_SALARY", F.col("annual_salary") < 0),
        RowRule("FUTURE_JOINING_DATE", F.col("joining_date") > date_lit(as_of)),
        DuplicateRule("DUPLICATE_EMPLOYEE_ID", ["employee_id"]),
        # Managers must be employees of the same batch that survived deduplication.
        ReferenceRule("MANAGER_NOT_FOUND", "manager_id", lambda survivors: survivors.select("employee_id")),
    ])


def ingest_stores(raw: DataFrame, accepted_employee_ids: DataFrame, as_of: date | str) -> CascadeResult:
    df = standardize(raw, upper=("store_type", "state", "region", "store_status"))
    return run_cascade(df, [
        required(["store_id", "store_name", "store_type", "city", "state", "region", "store_status"],
                 ["store_id", "store_name", "city", "state", "region"]),
        not_in("store_type", STORE_TYPES, "INVALID_STORE_TYPE"),
        not_in("region", REGIONS, "INVALID_REGION"),
        not_in("store_status", STORE_STATUSES, "INVALID_STORE_STATUS"),
        not_matching("postal_code", r"^[0-9]{6}$", "INVALID_POSTAL_CODE", null_passes=True),
        DuplicateRule("DUPLICATE_STORE_ID", ["store_id"]),
        ReferenceRule("MANAGER_NOT_FOUND", "manager_id", accepted_employee_ids),
        RowRule("FUTURE_OPENING_DATE", F.col("opening_date") > date_lit(as_of)),
    ])


def ingest_orders(raw: DataFrame, accepted_customer_ids: DataFrame, accepted_store_ids: DataFrame) -> CascadeResult:
    df = standardize(raw, upper=("order_status", "payment_method"))
    return run_cascade(df, [
        required(["order_id", "customer_id", "store_id", "order_date", "total_amount"],
                 ["order_id", "customer_id", "store_id"]),
        RowRule("NEGATIVE_ORDER_AMOUNT", F.col("total_amount") < 0),
        not_in("order_status", ORDER_STATUSES, "INVALID_ORDER_STATUS"),
        not_in("payment_method", PAYMENT_METHODS, "INVALID_PAYMENT_METHOD"),
        DuplicateRule("DUPLICATE_ORDER_ID", ["order_id"]),
        ReferenceRule("CUSTOMER_NOT_FOUND", "customer_id", accepted_customer_ids, null_passes=False),
        ReferenceRule("STORE_NOT_FOUND", "store_id", accepted_store_ids, null_passes=False),
    ])


def _amount_mismatch(accepted_orders: DataFrame):
    totals = accepted_orders.select(F.col("order_id").alias("_order_key"), F.col("total_amount").alias("_order_total"))

    def check(survivors: DataFrame) -> DataFrame:
        joined = survivors.join(totals, F.col("order_id") == F.col("_order_key"), "left")
        return joined.withColumn("_fails", F.col("transaction_amount") != F.col("_order_total"))

    return check


def ingest_payments(raw: DataFrame, accepted_orders: DataFrame, accepted_customer_ids: DataFrame) -> CascadeResult:
    df = standardize(raw, upper=("payment_method", "payment_status", "currency", "payment_provider"))
    return run_cascade(df, [
        required(
            ["payment_id", "order_id", "customer_id", "payment_method", "payment_status", "transaction_amount",
             "currency", "transaction_timestamp"],
            ["payment_id", "order_id", "customer_id"],
        ),
        not_matching("payment_id", r"^PAY[0-9]{8}$", "INVALID_PAYMENT_ID"),
        not_in("payment_method", PAYMENT_METHODS, "INVALID_PAYMENT_METHOD"),
        not_in("payment_status", PAYMENT_STATUSES, "INVALID_PAYMENT_STATUS"),
        RowRule("NEGATIVE_PAYMENT_AMOUNT", F.col("transaction_amount") < 0),
        not_in("currency", CURRENCIES, "INVALID_CURRENCY"),
        not_matching("card_last4", r"^[0-9]{4}$", "INVALID_CARD_LAST4", null_passes=True),
        DuplicateRule("DUPLICATE_PAYMENT_ID", ["payment_id"]),
        ReferenceRule("ORDER_NOT_FOUND", "order_id", accepted_orders.select("order_id"), null_passes=False),
        ReferenceRule("CUSTOMER_NOT_FOUND", "customer_id", accepted_customer_ids, null_passes=False),
        CustomRule("PAYMENT_ORDER_AMOUNT_MISMATCH", _amount_mismatch(accepted_orders)),
    ])


def ingestion_audit(feeds: list[tuple[str, DataFrame, CascadeResult]]) -> DataFrame:
    """Per feed: source, accepted, invalid and duplicate counts, overall and per reason.

    ``feeds`` holds (pipeline name, raw input, cascade result).  Invalid counts
    include duplicates, so source = accepted + invalid - duplicate survivors.
    """
    frames = []
    for name, raw, result in feeds:
        source = raw.agg(F.count(F.lit(1))).scalar()
        target = result.accepted.agg(F.count(F.lit(1))).scalar()
        duplicate = F.col(REASON).startswith("DUPLICATE_")
        per_reason = result.quarantined.groupBy(F.col(REASON).alias("reason")).agg(
            F.count(F.lit(1)).alias("invalid_count"),
            F.count_if(duplicate).alias("duplicate_count"),
        )
        overall = result.tagged().agg(
            F.count_if(F.col(REASON).isNotNull()).alias("invalid_count"),
            F.count_if(F.coalesce(duplicate, F.lit(False))).alias("duplicate_count"),
        ).select(F.lit("ALL").alias("reason"), "invalid_count", "duplicate_count")
        frames.append(
            per_reason.unionByName(overall).select(
                F.lit(name).alias("pipeline_name"),
                "reason",
                source.cast("bigint").alias("source_count"),
                target.cast("bigint").alias("target_count"),
                F.col("invalid_count").cast("bigint"),
                F.col("duplicate_count").cast("bigint"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
