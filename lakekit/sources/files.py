"""Readers and writers for landing files and layered tables.

Writers never overwrite a folder that the same plan reads: a new state of a
table is written to a fresh location and read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from lakekit.session import fresh_work_dir
from lakekit.sources.folders import size


def csv_scan_typed(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Headered CSV read with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def csv_load_lenient(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Bulk load: skip one header line, pad short rows with NULL, drop extra fields."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def table_overwrite(df: DataFrame, path: str) -> None:
    """Full refresh that also replaces the schema."""
    df.write.mode("overwrite").parquet(path)


def counted_overwrite(df: DataFrame, path: str) -> int:
    """Full refresh that also returns the number of rows written, counted while they are written."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return seen.get.get("rows", 0)


def quarantine_write(rejects: list[DataFrame], path: str) -> DataFrame:
    """Collect the rejects of all rules in one table with one append."""
    combined = rejects[0]
    for r in rejects[1:]:
        combined = combined.unionByName(r, allowMissingColumns=True)
    combined.write.mode("append").parquet(path)
    return combined


def partitioned_write(df: DataFrame, path: str, date_col: str, fmt: str = "parquet",
                      spread_by: list[str] | None = None) -> None:
    """Write ``year=/month=/day=`` folders, replacing only the partitions written.

    Rows are range-partitioned by their date (then ``spread_by`` columns)
    before the write: each task covers a contiguous run of days and writes
    one file per day it holds, and a day too large for one task is split
    across several, so a hot day never lands in a single writer.
    """
    parts = df.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day": F.dayofmonth(date_col),
        }
    )
    (
        parts.repartitionByRange(F.col(date_col), *[F.col(c) for c in (spread_by or [])])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day")
        .format(fmt)
        .save(path)
    )


def _edges_below(value: Column, edges: list[float], bits: int) -> Column:
    """How many of the sorted ``edges``, fewer than ``2**bits``, are below ``value``, by halving."""
    if not edges:
        return F.lit(0)
    sorted_edges, steps = F.array(*[F.lit(e) for e in edges]), F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))])
    # Past the last edge ``get`` is NULL, and the step is not taken.
    search = lambda v: F.aggregate(
        steps, F.lit(0), lambda below, step: below + F.when(F.get(sorted_edges, below + step - 1) < v, step).otherwise(0)
    )
    return F.transform(F.array(value), search)[0]  # the value is computed once


def zorder_key(df: DataFrame, cols: list[str], bits: int = 8) -> Column:
    """A Z-order (bit-interleaved) key over ``cols``.

    Each column is mapped to an order-preserving bucket in ``[0, 2**bits)``
    by approximate quantiles (one aggregate over the data returns the bucket
    boundaries, a bounded list); strings and other non-numeric columns are
    ordered by their first bytes, so ranges of them stay together.
    """
    numeric = {f.name: isinstance(f.dataType, NumericType) for f in df.schema.fields}

    def surrogate(c: str) -> Column:
        if numeric[c]:
            return F.col(c).cast("double")
        start = F.rpad(F.hex(F.substring(F.col(c).cast("string").cast("binary"), 1, 7)), 14, "0")
        return F.conv(start, 16, 10).cast("double")

    buckets = 1 << bits
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(
        *[F.percentile_approx(surrogate(c), probs, 10000).alias(f"_b{i}") for i, c in enumerate(cols)]
    ).first()
    key = F.lit(0).cast("long")
    for j, c in enumerate(cols):
        edges = sorted(set(float(x) for x in (bounds[f"_b{j}"] or [])))
        # A column with few values uses the whole range too, or its top bits would never differ.
        spread = [
            sum((i * buckets // (len(edges) + 1) >> bit & 1) << bit * len(cols) + j for bit in range(bits)) for i in range(len(edges) + 1)
        ]
        value = F.coalesce(surrogate(c), F.lit(float("-inf")))
        key = key.bitwiseOR(F.get(F.array(*[F.lit(s).cast("long") for s in spread]), _edges_below(value, edges, bits)))
    return key


def cluster_rewrite(df: DataFrame, path: str, cols: list[str], target_files: int | None = None,
                    file_bytes: int = 128 << 20) -> None:
    """Compact into fewer, larger files with rows Z-ordered by ``cols``.

    Rows are range-partitioned and sorted on a bit-interleaved key of the
    columns, so each file covers a compact region in every column and its
    min/max statistics let a scan skip it for predicates on any of them.
    Range partitioning samples the key distribution, so files get similar
    sizes even when one value is hot.  Without ``target_files`` they are about
    ``file_bytes`` large.
    """
    # Read for the quantiles and for the write.
    spark, stored = df.sparkSession, fresh_work_dir(df.sparkSession, "cluster")
    df.write.parquet(stored)
    df = spark.read.parquet(stored)
    n = target_files or -(-max(1, size(spark, stored)) // file_bytes)
    z = zorder_key(df, cols)
    (
        df.withColumn("_z", z)
        .repartitionByRange(n, F.col("_z"))
        .sortWithinPartitions("_z", *cols)
        .drop("_z")
        .write.mode("overwrite")
        .parquet(path)
    )


def report_export(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a (small) result table as headered CSV or JSON lines."""
    writer = df.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported report format: {fmt}")
