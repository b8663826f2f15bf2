"""Retail sales medallion: bronze rows to silver lines to gold daily KPIs.

Silver keeps the newest copy of each sale, fills defaults, standardizes ids,
drops impossible rows and computes the line amount.  Gold aggregates silver per
day.  All money is exact decimal arithmetic; a double price is taken as its
shortest decimal form before it is multiplied.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions.columns import (
    date_lit,
    exact_decimal,
    newest_first_key,
    round_half_up,
    std_upper,
    ts_lit,
)
from lakekit.operators.dedupe import pick_one_per_key, row_order_key
from lakekit.operators.ranking import ranked_top

RAW_SALES_COLUMNS = [
    "sale_id", "store_id", "customer_id", "product_id", "sale_date", "quantity", "price",
    "source_file", "ingested_at",
]
# The seven business columns of a sale, in the order they are hashed and checked.
SALES_VALUE_COLUMNS = ["sale_id", "store_id", "customer_id", "product_id", "sale_date", "quantity", "price"]

SILVER_COLUMNS = [
    "sale_id", "store_id", "customer_id", "product_id", "sale_date", "quantity", "price",
    "sales_amount", "source_file", "ingested_at", "processing_timestamp", "record_status",
]

GOLD_COLUMNS = [
    "sale_date", "total_orders", "total_quantity", "total_revenue", "average_order_value",
    "average_selling_price", "unique_customers", "unique_products", "average_items_per_order",
]


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Landing rows that parsed completely (no rescued text)."""
    return raw.where(F.col("rescued_data").isNull()).select(*RAW_SALES_COLUMNS)


def dedupe_latest_sale(df: DataFrame) -> DataFrame:
    """Newest copy per ``sale_id``: latest ``ingested_at``, then smallest file, quantity, price."""
    # The pick compares all columns from left to right; in this order each is shuffled only once.
    _, age = newest_first_key("ingested_at")
    aged = df.withColumn("_age", age).drop("ingested_at")
    first = ["_age", "source_file", "quantity", "price"]
    ordered = aged.select(*first, *[c for c in aged.columns if c not in first])
    picked = pick_one_per_key(ordered, ["sale_id"], keep_partitioning=True)
    return picked.withColumn("ingested_at", F.timestamp_micros(-F.col("_age"))).select(*df.columns)


def fill_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Replace NULLs with defaults: quantity and price 0, unknown customer and product."""
    defaults = defaults or {"quantity": 0, "price": 0.0, "customer_id": "UNKNOWN", "product_id": "UNKNOWN"}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def standardize_ids(df: DataFrame, cols: tuple[str, ...] = ("store_id", "customer_id", "product_id")) -> DataFrame:
    return df.withColumns({c: std_upper(c) for c in cols})


def filter_valid_sales(df: DataFrame, as_of: date | str) -> DataFrame:
    """Positive quantity and price, and a known sale date no later than ``as_of``."""
    return df.where(
        (F.col("quantity") > 0) & (F.col("price") > 0) & (F.col("sale_date") <= date_lit(as_of))
    )


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """``quantity x price`` rounded half-up to cents, with the price as its shortest decimal."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return round_half_up(q.cast("decimal(10,0)") * exact_decimal(price), 2)


def derive_sales_amount(df: DataFrame, run_ts: datetime | str) -> DataFrame:
    return df.withColumns(
        {
            "sales_amount": line_amount(),
            "processing_timestamp": ts_lit(run_ts),
            "record_status": F.lit("ACTIVE"),
        }
    )


def silver_sales(bronze: DataFrame, as_of: date | str, run_ts: datetime | str) -> DataFrame:
    """Silver sales lines from bronze rows.

    Deduplication comes first, so an invalid newest copy hides a valid older
    one: the newest copy is what the source currently says.
    """
    return (
        bronze.transform(dedupe_latest_sale)
        .transform(fill_defaults)
        .transform(standardize_ids)
        .transform(lambda d: filter_valid_sales(d, as_of))
        .transform(lambda d: derive_sales_amount(d, run_ts))
        .select(*SILVER_COLUMNS)
    )


def _exact_mean(total: Column, count: Column) -> Column:
    return total / count.cast("decimal(20,0)")


def daily_sales_summary(silver: DataFrame) -> DataFrame:
    """Daily KPIs: orders, quantity, revenue, order value, price, customers, products.

    Silver holds one row per sale, so orders are counted, not made distinct again.
    """
    agg = silver.groupBy("sale_date").agg(
        F.count("sale_id").alias("total_orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.sum("sales_amount").alias("revenue_exact"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(exact_decimal("price")).alias("price_sum"),
        F.count("price").alias("price_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return agg.select(
        "sale_date",
        "total_orders",
        "total_quantity",
        round_half_up("revenue_exact").alias("total_revenue"),
        round_half_up(_exact_mean(F.col("revenue_exact"), F.col("row_count"))).alias("average_order_value"),
        round_half_up(_exact_mean(F.col("price_sum"), F.col("price_count"))).alias("average_selling_price"),
        "unique_customers",
        "unique_products",
        round_half_up(_exact_mean(F.col("total_quantity").cast("decimal(20,0)"), F.col("total_orders"))).alias(
            "average_items_per_order"
        ),
    )


def kpi_violations(gold: DataFrame) -> DataFrame:
    """Days whose KPIs are impossible: negative revenue, or no orders or quantity."""
    return gold.where(
        (F.col("total_revenue") < 0) | (F.col("total_orders") <= 0) | (F.col("total_quantity") <= 0)
    )


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, orders and quantity per month of silver sales, which hold one row per sale."""
    return silver.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("sales_amount").cast("decimal(18,2)").alias("total_revenue"),
        F.count("sale_id").alias("total_orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
    )


def product_categories(products: DataFrame) -> DataFrame:
    """One category per standardized product id, taken from its smallest master row."""
    keyed = products.withColumn("_product_key", std_upper("product_id"))
    picked = pick_one_per_key(
        keyed, ["_product_key"], row_order_key(products), tie_break_all_columns=False, keep_partitioning=True
    )
    return picked.where(F.col("_product_key").isNotNull()).select(
        F.col("_product_key").alias("product_id"),
        std_upper("category").alias("category"),
    )


def category_revenue(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category; unknown products and blank categories are UNKNOWN.

    Sales are summed up per product first, so the join moves a row per product, not every sale.
    """
    cats = product_categories(products)
    by_product = silver.groupBy("product_id").agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    )
    joined = by_product.join(cats, "product_id", "left")
    category = F.when(
        F.col("category").isNull() | (F.col("category") == ""), F.lit("UNKNOWN")
    ).otherwise(F.col("category"))
    return joined.groupBy(category.alias("category")).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("orders").alias("total_orders"),
    )


def top_by_revenue(silver: DataFrame, key: str, k: int, count_name: str, count_expr: Column) -> DataFrame:
    """The ``k`` keys with the highest revenue, ties by key ascending, ranked 1..k."""
    totals = silver.groupBy(key).agg(
        F.sum("sales_amount").cast("decimal(18,2)").alias("total_revenue"),
        count_expr.alias(count_name),
    )
    return ranked_top(totals, [F.col("total_revenue").desc(), F.col(key).asc()], k).select(
        "rank", key, "total_revenue", count_name
    )


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_by_revenue(silver, "product_id", k, "total_quantity", F.sum(F.col("quantity").cast("bigint")))


def top_stores(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_by_revenue(
        silver.where(F.col("store_id").isNotNull()), "store_id", k, "total_orders", F.count(F.lit(1))
    )


def sales_trend(silver: DataFrame) -> DataFrame:
    """Daily revenue, change from the previous sales day and a 7-day calendar mean.

    The windows run over the daily aggregate (one row per day), never over
    sale rows, so their single partition stays small.
    """
    daily = silver.groupBy("sale_date").agg(F.sum("sales_amount").alias("daily_revenue"))
    by_day = Window.orderBy("sale_date")
    last7 = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    return daily.select(
        "sale_date",
        F.col("daily_revenue").cast("decimal(18,2)").alias("daily_revenue"),
        (F.col("daily_revenue") - F.lag("daily_revenue").over(by_day)).cast("decimal(18,2)").alias("revenue_change"),
        round_half_up(
            F.sum("daily_revenue").over(last7) / F.count(F.lit(1)).over(last7).cast("decimal(20,0)")
        ).alias("moving_avg_7d"),
    )


def customer_growth(silver: DataFrame) -> DataFrame:
    """New customers per month of first purchase, with a running total."""
    first = (
        silver.where(F.col("customer_id") != "UNKNOWN")
        .groupBy("customer_id")
        .agg(F.min("sale_date").alias("first_purchase"))
    )
    monthly = first.groupBy(F.trunc("first_purchase", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", "new_customers", F.sum("new_customers").over(running).alias("cumulative_customers"))


def daily_approx_distinct(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate daily distinct customers and products (HyperLogLog++ sketches).

    The sketches merge map-side, so the cost per day is a fixed-size register
    array no matter how many sales the day holds.
    """
    return silver.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"),
    )
