"""Customer and transaction layers: silver cleaning, gold calendar and customer 360.

Spend is aggregated per customer *before* the join to customers, so the join
moves one row per customer instead of every transaction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import digits_only, newest_first_key, round_half_up, strip, title_case, ts_lit, utc_date
from lakekit.operators.dedupe import pick_one_per_key, row_order_key

CUSTOMER_SILVER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "country", "customer_type", "status",
    "registration_date", "date_of_birth", "updated_at",
]


def clean_customers(accepted: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Silver customers: title-case names, normalized email, digit-only phone, upper country."""
    one = pick_one_per_key(accepted, ["customer_id"])
    email = F.lower(F.trim("email"))
    return one.select(
        "customer_id",
        title_case(F.trim("first_name")).alias("first_name"),
        title_case(F.trim("last_name")).alias("last_name"),
        F.when(email == "", F.lit(None).cast("string")).otherwise(email).alias("email"),
        digits_only("phone").alias("phone"),
        F.upper(F.trim("country")).alias("country"),
        "customer_type",
        "status",
        "registration_date",
        "date_of_birth",
        ts_lit(run_ts).alias("updated_at"),
    )


def clean_transactions(payments: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Silver transactions: newest copy per id, UTC date, non-negative decimal amount."""
    keyed = payments.withColumn("_tid", strip("payment_id"))
    order = newest_first_key("transaction_timestamp") + row_order_key(payments)
    one = pick_one_per_key(keyed, ["_tid"], order, tie_break_all_columns=False)
    return one.where(F.col("transaction_amount") >= 0).select(
        F.col("_tid").alias("transaction_id"),
        strip("customer_id").alias("customer_id"),
        utc_date("transaction_timestamp").alias("transaction_date"),
        F.col("transaction_amount").cast("decimal(18,2)").alias("amount"),
        F.upper(F.trim("country")).alias("country"),
        ts_lit(run_ts).alias("updated_at"),
    )


def transaction_calendar(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "transaction_id", "customer_id", "transaction_date", "amount", "country",
        F.year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("transaction_month"),
        F.quarter("transaction_date").alias("transaction_quarter"),
        F.when(F.col("amount") > 0, "COMPLETED").otherwise("INVALID").alias("transaction_status"),
    )


def customer_spend(transactions: DataFrame) -> DataFrame:
    """Per customer: count, total, exact mean (6 places) and last date of transactions."""
    agg = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return agg.select(
        "customer_id",
        "total_transactions",
        F.col("_sum").cast("decimal(18,2)").alias("total_spend"),
        F.when(F.col("_n") > 0, round_half_up(F.col("_sum") / F.col("_n").cast("decimal(20,0)"), 6, 22))
        .alias("average_transaction_value"),
        "last_transaction_date",
    )


def customer_360(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every silver customer with spend figures and a spend tier."""
    spend = customer_spend(transactions)
    joined = customers.join(spend, "customer_id", "left")
    total = F.coalesce(F.col("total_spend"), F.lit(0).cast("decimal(18,2)"))
    tier = (
        F.when(total >= 100000, "PLATINUM").when(total >= 50000, "GOLD").when(total >= 10000, "SILVER")
        .otherwise("STANDARD")
    )
    return joined.select(
        "customer_id", "first_name", "last_name", "email", "country",
        F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        total.alias("total_spend"),
        "average_transaction_value",
        "last_transaction_date",
        tier.alias("customer_tier"),
    )
