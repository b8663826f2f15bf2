"""File streams: drain new files of a table once, with exactly-once batch output.

Streams run with ``trigger(availableNow=True)``: every file not yet recorded in
the checkpoint is processed, then the query stops.  Batch outputs are written
to a folder named by the micro-batch id and overwritten on replay, so a retried
batch never writes twice and a restart from the checkpoint adds nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakekit.sources.folders import is_folder
from lakekit.sources.tables import schema_of, table_path


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table of a lakehouse root, with its declared schema.

    A table stored as a folder is streamed directly; a table stored as one
    file is streamed from its parent folder filtered to that file name.
    """
    schema = schema or schema_of(name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def stream_csv_landing(spark: SparkSession, folder: str, schema: StructType | str,
                       rescue_col: str = "rescued_data", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of new headered CSV files with a declared schema.

    A line that does not parse keeps its raw text in ``rescue_col`` (its typed
    columns are NULL), and ``source_file`` names the file each row came from.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full = StructType(list(schema.fields) + list(StructType.fromDDL(f"{rescue_col} string").fields))
    reader = (
        spark.readStream.schema(full)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", rescue_col)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).withColumn("source_file", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))


def batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


def drain(stream: DataFrame, checkpoint: str, handle_batch: Callable[[DataFrame, int], None]) -> None:
    """Process every available input once through ``handle_batch``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
