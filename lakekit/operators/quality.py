"""Data-quality checks that return result rows instead of raising.

Each check is one aggregate pass over its input (``count_if`` per rule, one
wide aggregate for all columns), followed by work on the tiny aggregate.
Raising on a failure is a separate gate (``require_passed``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.columns import date_lit, exact_percent, percent, round_half_up, utc_date
from lakekit.operators.dedupe import with_key_count
from lakekit.operators.sales import SALES_VALUE_COLUMNS, line_amount

PASSED, FAILED = "PASSED", "FAILED"

# Required sales columns and the declared type of each.
SALES_SCHEMA: list[tuple[str, str]] = [
    ("sale_id", "bigint"),
    ("store_id", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("sale_date", "date"),
    ("quantity", "int"),
    ("price", "double"),
]


def _status(failed: Column) -> Column:
    return F.when(failed, F.lit(FAILED)).otherwise(F.lit(PASSED))


def check_nulls(df: DataFrame, thresholds: dict[str, float] | None = None, default_threshold: float = 100.0) -> DataFrame:
    """NULL count and percentage per column, failing above the column's threshold.

    The printed percentage is rounded, the comparison uses the exact value, so
    one NULL in a million rows fails a zero threshold.
    """
    thresholds = thresholds or {}
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            F.lit(thresholds.get(c, default_threshold)).cast("decimal(5,2)").alias("threshold"),
        )
        for i, c in enumerate(cols)
    ]
    long = agg.select("_rows", F.inline(F.array(*entries)))
    exact = exact_percent(F.col("null_count"), F.col("_rows"))
    return long.select(
        "column_name",
        "null_count",
        percent("null_count", "_rows", 2, 5).alias("null_percentage"),
        "threshold",
        _status(F.coalesce(exact, F.lit(0)) > F.col("threshold")).alias("status"),
    )


def sales_null_thresholds() -> dict[str, float]:
    return {c: 0.0 for c in SALES_VALUE_COLUMNS}


def check_duplicates(df: DataFrame, keys: list[str], max_percentage: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """Repeated keys: a one-row summary and the list of repeated keys with counts.

    The percentage is repeated keys over total rows, compared exactly with the limit.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = counts.where(F.col("occurrences") > 1)
    summary = counts.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("occurrences") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("occurrences") > 1, F.col("occurrences"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_rows"),
    )
    exact = F.coalesce(exact_percent("duplicate_keys", "total_rows"), F.lit(0))
    summary = summary.select(
        "total_rows",
        "duplicate_keys",
        "duplicate_rows",
        percent("duplicate_keys", "total_rows", 2, 5).alias("duplicate_percentage"),
        _status(exact > F.lit(max_percentage)).alias("status"),
    )
    return summary, repeated


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows breaking a primary key: NULL key parts and every row of a repeated key.

    Rows identical in every column are reported once.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = with_key_count(df, keys, "_key_rows")
    issue = F.when(any_null, F.lit("NULL_KEY")).when(F.col("_key_rows") > 1, F.lit("DUPLICATE_KEY"))
    return (
        counted.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .drop("_key_rows")
        .dropDuplicates()
    )


def sales_rules(as_of: date | str) -> dict[str, Column]:
    """The conditions under which a silver sale breaks a rule, by the name of their count."""
    return {
        "quantity_violations": F.col("quantity") < 1,
        "price_violations": (F.col("price") < 0.01) | (F.col("price") > 100000),
        "amount_violations": F.col("sales_amount") != line_amount(),
        "future_date_violations": F.col("sale_date") > date_lit(as_of),
    }


def check_business_rules(silver: DataFrame, as_of: date | str) -> DataFrame:
    """Counts of sales-rule violations; NULL never violates, a row may count twice."""
    rules = sales_rules(as_of)
    agg = silver.agg(*[F.count_if(broken).alias(name) for name, broken in rules.items()])
    return agg.select("*", sum(map(F.col, rules), F.lit(0)).cast("bigint").alias("total_violations")).withColumn(
        "status", _status(F.col("total_violations") > 0)
    )


def check_table(df: DataFrame, key: str, rules: dict[str, Column], required: list[str]) -> DataFrame:
    """Several checks in one pass: a row with ``rows``, ``repeated_keys``, ``violations`` and ``columns_with_nulls``.

    Every key is counted together with its broken ``rules`` and its NULLs in ``required``
    columns, so the table is read and shuffled once, however many checks there are.
    """
    nulls = [f"_null{i}" for i in range(len(required))]
    by_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(broken).alias(name) for name, broken in rules.items()],
        *[F.count_if(F.col(c).isNull()).alias(name) for c, name in zip(required, nulls)],
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return by_key.agg(
        total("_rows").alias("rows"), F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        sum(map(total, rules), F.lit(0)).alias("violations"),
        sum(((total(c) > 0).cast("int") for c in nulls), F.lit(0)).alias("columns_with_nulls"),
    )


def check_schema(spark: SparkSession, df: DataFrame, declared_columns: list[tuple[str, str]]) -> DataFrame:
    """Compare a table with its declared columns and count rows breaking required ones.

    The column list comes from the schemas (metadata, a handful of rows); the
    NULL counts come from one aggregate over the data.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = dict(declared_columns)
    names = [c for c, _ in declared_columns] + [c for c in df.columns if c not in declared]
    checked = [c for c in declared if c in actual]
    meta = spark.createDataFrame(
        [(n, declared.get(n), actual.get(n), i) for i, n in enumerate(names)],
        "column_name string, expected_type string, actual_type string, _pos int",
    )
    if checked:
        counts = df.agg(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("bad_rows"))
                        for c in checked
                    ]
                )
            )
        )
    else:
        counts = spark.createDataFrame([], "column_name string, bad_rows bigint")
    joined = meta.join(counts, "column_name", "left").withColumn("bad_rows", F.coalesce("bad_rows", F.lit(0)).cast("bigint"))
    status = (
        F.when(F.col("actual_type").isNull(), F.lit("MISSING"))
        .when(F.col("expected_type").isNull(), F.lit("UNEXPECTED"))
        .when(F.col("expected_type") != F.col("actual_type"), F.lit("TYPE_MISMATCH"))
        .when(F.col("bad_rows") > 0, F.lit("NULLS"))
        .otherwise(F.lit(PASSED))
    )
    return joined.select("column_name", "expected_type", "actual_type", "bad_rows", status.alias("status"))


def schema_failures(result: DataFrame) -> Column:
    return ~F.col("status").isin("UNEXPECTED", PASSED)


def reconcile_counts(source_count: DataFrame, target_count: DataFrame, comparison: str) -> DataFrame:
    """One reconciliation row from two one-row count frames (columns ``n``).

    The target count enters as a scalar subquery, so no join is planned.
    """
    row = source_count.select(F.col("n").cast("bigint").alias("source_count")).select(
        "source_count", target_count.select(F.col("n").cast("bigint")).scalar().alias("target_count")
    )
    loss = F.col("source_count") - F.col("target_count")
    return row.select(
        F.lit(comparison).alias("comparison"),
        "source_count",
        "target_count",
        loss.alias("loss"),
        percent(F.abs(loss), F.col("source_count"), 2, 7).alias("loss_percentage"),
        _status(loss != 0).alias("status"),
    )


def reconcile_revenue(source: DataFrame, source_col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Sums of money on two layers must agree to the cent; an empty sum is 0."""
    s = source.agg(F.coalesce(F.sum(source_col), F.lit(0)).alias("source_revenue"))
    t = target.agg(F.coalesce(F.sum(target_col), F.lit(0)).alias("target_revenue"))
    row = s.select("source_revenue", t.scalar().alias("target_revenue"))
    diff = F.col("source_revenue") - F.col("target_revenue")
    return row.select(
        round_half_up("source_revenue").alias("source_revenue"),
        round_half_up("target_revenue").alias("target_revenue"),
        round_half_up(diff).alias("difference"),
        _status(round_half_up(diff) != 0).alias("status"),
    )


def landing_manifest(raw: DataFrame) -> DataFrame:
    """One entry per delivered file and delivery day (UTC date of arrival)."""
    return raw.select("source_file", utc_date("ingested_at").alias("delivery_date")).distinct()


def check_landing_files(manifest: DataFrame, expected_files: DataFrame,
                        name_pattern: str = r"^sales_[0-9]{3}_[0-9]{8}\.csv$") -> DataFrame:
    """Per delivery day: file count, repeated names, extension, name and business date.

    ``expected_files`` is a one-row frame with column ``expected_files``.
    """
    # A window has few rows, the delivery days of a file name; a join would read the landing rows twice.
    first_day = F.min("delivery_date").over(Window.partitionBy("source_file"))
    m = manifest.where(F.col("source_file").isNotNull()).withColumn("_first_day", first_day)
    name = F.col("source_file")
    matches = name.rlike(name_pattern)
    business_day = F.date_format(F.date_sub("delivery_date", 1), "yyyyMMdd")
    digits = F.regexp_extract(name, r"([0-9]{8})\.csv$", 1)
    per_day = m.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count_if(F.col("_first_day") < F.col("delivery_date")).alias("repeated_names"),
        F.count_if(~name.endswith(".csv")).alias("bad_extension"),
        F.count_if(~matches).alias("bad_name"),
        F.count_if(matches & (digits != business_day)).alias("wrong_date"),
    )
    out = per_day.withColumn("expected_files", expected_files.select(F.col("expected_files").cast("bigint")).scalar())
    ok = (
        (F.col("file_count") == F.col("expected_files"))
        & (F.col("repeated_names") == 0)
        & (F.col("bad_extension") == 0)
        & (F.col("bad_name") == 0)
        & (F.col("wrong_date") == 0)
    )
    return out.select(
        "delivery_date", "file_count", "expected_files", "repeated_names", "bad_extension", "bad_name",
        "wrong_date", _status(~ok).alias("status"),
    )


def expected_store_files(stores: DataFrame, first_day: date | str, last_day: date | str) -> DataFrame:
    """Every expected daily file of every store with an ``S`` + three digits id.

    Each store row expands to its own calendar (``sequence`` + ``explode``), so
    there is no join of stores with days.
    """
    ids = stores.select("store_id").where(F.col("store_id").rlike(r"^S[0-9]{3}$")).distinct()
    days = ids.select(
        "store_id",
        F.explode(F.sequence(date_lit(first_day), date_lit(last_day))).alias("business_date"),
    )
    name = F.concat(
        F.lit("sales_"), F.substring("store_id", 2, 3), F.lit("_"),
        F.date_format("business_date", "yyyyMMdd"), F.lit(".csv"),
    )
    return days.withColumn("expected_file", name)


def check_file_arrival(expected: DataFrame, delivered_names: DataFrame) -> DataFrame:
    """Expected files that equal no delivered file name."""
    return expected.join(
        delivered_names.select(F.col("source_file").alias("expected_file")).distinct(), "expected_file", "left_anti"
    ).select("store_id", "business_date", "expected_file")


def quality_score(results: DataFrame) -> DataFrame:
    """``passed / executed x 100`` to 2 places (0 when empty); FAILED when any check failed."""
    agg = results.agg(
        F.count(F.lit(1)).alias("checks_executed"),
        F.count_if(F.col("status") == PASSED).alias("checks_passed"),
        F.count_if(F.col("status") == FAILED).alias("checks_failed"),
    )
    return agg.select(
        "*",
        percent("checks_passed", "checks_executed", 2, 5).alias("quality_score"),
        _status(F.col("checks_failed") > 0).alias("overall_status"),
    )


def expect_no_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """A data test: the rows that violate it."""
    return df.where(predicate)


def require_passed(result: DataFrame, what: str) -> None:
    """Raise when any row of a check result is FAILED (the optional hard gate)."""
    failed = result.where(F.col("status") == FAILED).limit(1).count()
    if failed:
        raise ValueError(f"quality check failed: {what}")


def data_test(test: str, model: str, column: str, failing: DataFrame, on_failure: str = FAILED) -> DataFrame:
    """One result row for a data test whose failing rows are given."""
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test).alias("test_name"), F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures",
        F.when(F.col("failures") == 0, PASSED).otherwise(on_failure).alias("status"),
    )
