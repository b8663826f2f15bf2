"""Files whose column types differ: a report of the types found, and one table that holds them all.

Every cell is known by its text.  A column of a file has the narrowest type that holds all
its texts, and the table takes the narrowest type over all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import exact_decimal

# Bits of the kinds of text in a column; bits of several kinds add up.
INTEGER, DECIMAL, DATE, TEXT = 1, 2, 4, 8
SPARK_TYPES = {"INTEGER": "decimal(38,0)", "DECIMAL": "decimal(38,12)", "DATE": "date"}
RESCUED = "map<string,string>"


def _kind(cell: Column) -> Column:
    """The bit of a cell's kind; NULL for an empty cell."""
    text = F.trim(cell)
    return (
        F.when(text == "", None).when(text.rlike("^-?[0-9]+$"), INTEGER).when(text.rlike(r"^-?[0-9]+\.[0-9]+$"), DECIMAL)
        .when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull(), DATE).when(text.isNotNull(), TEXT)
    )


def _type_of(kinds: Column) -> Column:
    return (
        F.when(F.coalesce(kinds, F.lit(0)) == 0, "EMPTY").when(kinds == INTEGER, "INTEGER").when(kinds <= INTEGER + DECIMAL, "DECIMAL")
        .when(kinds == DATE, "DATE").otherwise("STRING")
    )


def _plain(number: Column) -> Column:
    """A decimal with a fraction part as text, without needless zeros."""
    return F.rtrim(F.rtrim(number.cast("string"), F.lit("0")), F.lit("."))


def file_cells(landing: DataFrame, columns: list[str], file_col: str = "source_file", rescued_col: str = "rescued_data") -> DataFrame:
    """The texts of every row: ``file``, the declared ``columns`` and ``more``, a map of undeclared ones.

    ``rescued_col`` is a JSON object with the texts that did not fit their declared type,
    and with the columns that were not declared; anything else in it is ignored.
    """
    rescued = F.from_json(F.when(F.col(rescued_col).rlike(r"^\s*\{"), F.col(rescued_col)), RESCUED)
    kinds = dict(landing.dtypes)

    def text(c: str) -> Column:
        if kinds[c] not in ("double", "float"):
            return F.col(c).cast("string")
        whole = F.col(c).try_cast("decimal(38,0)")
        return F.when(whole == F.col(c), whole.cast("string")).otherwise(F.coalesce(_plain(exact_decimal(c)), F.col(c).cast("string")))

    known = [*columns, "_file_path"]
    return landing.withColumn("_rescued", rescued).select(
        F.col(file_col).alias("file"), *[F.coalesce(F.col("_rescued")[c], text(c)).alias(c) for c in columns],
        F.map_filter("_rescued", lambda name, _: ~name.isin(known)).alias("more"),
    )


def type_drift(cells: DataFrame) -> DataFrame:
    """Every type found per column with its number of files, and the type that holds all of them.

    Declared columns take one aggregate per file, without a row per cell.
    """
    columns = [c for c in cells.columns if c not in ("file", "more")]
    declared = cells.groupBy("file").agg(*[F.bit_or(_kind(F.col(c))).alias(c) for c in columns]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("kinds")) for c in columns]))
    )
    more = cells.select("file", F.explode("more").alias("column_name", "cell")).groupBy("file", "column_name").agg(F.bit_or(_kind(F.col("cell"))).alias("kinds"))
    found = declared.unionByName(more.select("column_name", "kinds")).groupBy("column_name", _type_of(F.col("kinds")).alias("file_type")).agg(
        F.count(F.lit(1)).alias("files"), F.bit_or("kinds").alias("kinds")
    )
    merged = found.groupBy(F.col("column_name").alias("_column")).agg(_type_of(F.bit_or("kinds")).alias("merged_type"))
    return found.join(merged, F.col("column_name") == F.col("_column")).select("column_name", "file_type", "files", "merged_type")


def load_merged(cells: DataFrame, merged: dict[str, str]) -> DataFrame:
    """All rows in one table with the ``merged`` type of every column.

    ``texts`` maps columns to texts that their typed value does not give back, such as
    padded or very long numbers, so nothing that a file says is lost.
    """
    def text(c: str) -> Column:
        return F.col(c) if c in cells.columns else F.col("more")[c]

    typed = {c: text(c) if kind not in SPARK_TYPES else F.trim(text(c)).try_cast(SPARK_TYPES[kind]) for c, kind in merged.items()}
    differs = [
        F.when(~text(c).eqNullSafe(_plain(typed[c]) if merged[c] == "DECIMAL" else typed[c].cast("string")), F.struct(F.lit(c).alias("name"), text(c).alias("text")))
        for c in merged if merged[c] in SPARK_TYPES
    ]
    texts = F.map_from_entries(F.array_compact(F.array(*differs))) if differs else F.lit(None).cast(RESCUED)
    return cells.select(F.col("file").alias("source_file"), *[value.alias(c) for c, value in typed.items()], texts.alias("texts"))
