"""Lineage edges and impact walks.

Edges are rows (source table/column -> target table/column, pipeline).  A walk goes on
from the nodes it has just reached, one link or one leap at a time.  Leaps join nodes that
are 2, 4, 8 ... links apart, so a long chain takes few turns.  They lead only through nodes
with few ways in and out, so their number grows with the links, not with the pairs of nodes.
Nodes keep their least depth, and cycles end the walk instead of looping.  What a turn
finds is stored, so a deep walk does not grow its plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import strip
from lakekit.operators.incremental import upsert_by_key
from lakekit.session import store

EDGE_COLUMNS = [
    "source_table", "source_column", "target_table", "target_column", "relationship_type", "pipeline_name",
    "transformation_type", "data_classification", "is_active",
]
EDGE_KEY = ["source_table", "source_column", "target_table", "target_column", "pipeline_name"]
# Leaps meet only in nodes that join at most this number of pairs.
WAYS_THROUGH = 4


def lineage_edges(declarations: DataFrame, column_classes: DataFrame | None = None) -> DataFrame:
    """Registry rows for declared lineage, with defaults filled in.

    ``declarations`` has pipeline_name, source_table, target_table,
    transformation_type and ``columns`` (array of source_column/target_column
    structs, may be empty).  Each declaration gives one table edge (column
    ``*``, TRANSFORMED_FROM, classification UNKNOWN) and one DERIVED_FROM edge
    per column pair, classified like its source column when
    ``column_classes`` (table_name, column_name, classification) knows it.
    """
    table_edges = declarations.select(
        "source_table", F.lit("*").alias("source_column"), "target_table", F.lit("*").alias("target_column"),
        F.lit("TRANSFORMED_FROM").alias("relationship_type"), "pipeline_name", "transformation_type",
        F.lit("UNKNOWN").alias("data_classification"), F.lit(True).alias("is_active"),
    )
    pairs = declarations.select(
        "pipeline_name", "source_table", "target_table", "transformation_type", F.explode("columns").alias("c")
    ).select(
        "pipeline_name", "source_table", "target_table", "transformation_type",
        F.col("c.source_column").alias("source_column"), F.col("c.target_column").alias("target_column"),
    )
    if column_classes is not None:
        classes = column_classes.select(
            F.col("table_name").alias("source_table"), F.col("column_name").alias("source_column"),
            F.col("classification").alias("_class"),
        )
        pairs = pairs.join(classes, ["source_table", "source_column"], "left")
    else:
        pairs = pairs.withColumn("_class", F.lit(None).cast("string"))
    column_edges = pairs.select(
        "source_table", "source_column", "target_table", "target_column",
        F.lit("DERIVED_FROM").alias("relationship_type"), "pipeline_name", "transformation_type",
        F.coalesce("_class", F.lit("UNKNOWN")).alias("data_classification"), F.lit(True).alias("is_active"),
    )
    return table_edges.unionByName(column_edges).select(*EDGE_COLUMNS)


def register_lineage(registry: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Upsert edges into the registry on the edge key; re-registering changes nothing."""
    return upsert_by_key(registry, edges.dropDuplicates(EDGE_KEY), EDGE_KEY)


def _node(table: str, column: str):
    return F.when(F.col(column) == "*", F.col(table)).otherwise(F.concat_ws(".", F.col(table), F.col(column)))


def _columns_of_tables(edges: DataFrame) -> DataFrame:
    """Links from every table to its known columns, so that a walk from a table covers them."""
    ends = [edges.select(F.col(f"{end}_table").alias("t"), F.col(f"{end}_column").alias("c")) for end in ("source", "target")]
    return ends[0].unionByName(ends[1]).where("c <> '*'").select(F.col("t").alias("_from"), F.concat_ws(".", "t", "c").alias("_to"))


def registry_from_records(records: DataFrame) -> DataFrame:
    """The current edges among everything that jobs have declared about themselves.

    Names are compared without case and outer blanks; missing columns mean the whole
    table (``*``).  The latest declaration of an edge by a job counts, and records
    without a source or target table are no edges.
    """
    def name(c: str):
        return F.nullif(F.lower(strip(c)), F.lit(""))

    whole = F.lit("*")
    edges = records.select(
        name("source_table").alias("source_table"), F.coalesce(name("source_column"), whole).alias("source_column"),
        name("target_table").alias("target_table"), F.coalesce(name("target_column"), whole).alias("target_column"),
        "pipeline_name", "declared_at", "record_id", "relationship_type", "transformation_type",
        F.coalesce(F.nullif(F.upper(strip("data_classification")), F.lit("")), F.lit("UNKNOWN")).alias("data_classification"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
    ).where("source_table IS NOT NULL AND target_table IS NOT NULL")
    default = F.when((F.col("source_column") == "*") | (F.col("target_column") == "*"), "TRANSFORMED_FROM").otherwise("DERIVED_FROM")
    edges = edges.withColumn("relationship_type", F.coalesce("relationship_type", default))
    values = ["relationship_type", "transformation_type", "data_classification", "is_active"]
    latest = edges.groupBy(*EDGE_KEY).agg(F.max(F.struct("declared_at", "record_id", *values)).alias("_last"))
    return latest.select(*EDGE_KEY, *[F.col("_last")[c].alias(c) for c in values]).select(*EDGE_COLUMNS)


def _with_leaps(links: DataFrame) -> DataFrame:
    """``links`` and leaps over 2, 4, 8 ... of them: ``_from``, ``_to`` and ``hops``.

    Every length adds at most ``WAYS_THROUGH`` rows per node.
    """
    leaps = store(links.where("_from <> _to").distinct(), "lineage_leaps")
    lengths, hops, longest = [leaps.withColumn("hops", F.lit(1))], 1, leaps.count()
    while 2 * hops <= longest:
        ways_in = leaps.groupBy(F.col("_to").alias("_mid")).agg(F.count(F.lit(1)).alias("ways_in"))
        ways_out = leaps.groupBy(F.col("_from").alias("_mid")).agg(F.count(F.lit(1)).alias("ways_out"))
        quiet = ways_in.join(ways_out, "_mid").where(F.col("ways_in") * F.col("ways_out") <= WAYS_THROUGH).select("_mid")
        first = leaps.select("_from", F.col("_to").alias("_mid")).join(quiet, "_mid")
        onward = leaps.select(F.col("_from").alias("_mid"), "_to")
        leaps, hops = store(first.join(onward, "_mid").where("_from <> _to").select("_from", "_to").distinct(), "lineage_leaps"), 2 * hops
        if leaps.isEmpty():
            break
        lengths.append(leaps.withColumn("hops", F.lit(hops)))
    return reduce(DataFrame.unionByName, lengths)


def reach(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Everything that ``starts`` lead to: ``origin``, ``node`` and ``depth``, the fewest links between them.

    ``links`` has ``_from`` and ``_to``; ``starts`` has ``node``.  Every start is an origin of
    its own, and a start is not reported as reached from itself.  Links with a NULL end lead nowhere.

    A leap may reach a node before a shorter way does.  The node then goes into a later turn
    again with its new depth; the walk ends when a turn finds no node and no shorter way.
    """
    leaps = store(_with_leaps(links), "lineage_links")
    fresh = store(starts.select(F.col("node").alias("origin"), "node", F.lit(0).alias("depth")).distinct(), "lineage_starts")
    found = [fresh]
    while True:
        reached = reduce(DataFrame.unionByName, found).groupBy("origin", "node").agg(F.min("depth").alias("depth"))
        onward = (
            fresh.join(leaps, F.col("node") == F.col("_from")).groupBy("origin", F.col("_to").alias("node"))
            .agg(F.min(F.col("depth") + F.col("hops")).alias("depth"))
        )
        known = reached.withColumnRenamed("depth", "_known")
        fresh = store(
            onward.join(known, ["origin", "node"], "left").where("_known IS NULL OR depth < _known").select("origin", "node", "depth"),
            "lineage_reached",
        )
        if fresh.isEmpty():
            return reached.where("depth > 0")
        found.append(fresh)


def lineage_impact(edges: DataFrame, start: list[str], direction: str = "downstream") -> DataFrame:
    """Every node reachable from ``start`` (tables or ``table.column``) with its least depth.

    ``direction`` is ``downstream`` (follow edges forward) or ``upstream``.  Reaching a
    table reaches its columns, one hop further.
    """
    active = edges.where("is_active")
    src, dst = _node("source_table", "source_column"), _node("target_table", "target_column")
    if direction == "upstream":
        src, dst = dst, src
    links = active.select(src.alias("_from"), dst.alias("_to")).unionByName(_columns_of_tables(active))
    starts = edges.sparkSession.createDataFrame([(s,) for s in start], "node string")
    nearest = reach(links, starts).where(~F.col("node").isin(start)).groupBy("node").agg(F.min("depth").alias("depth"))
    return nearest.select(F.lit(",".join(start)).alias("start_nodes"), "node", "depth", F.lit(direction).alias("direction"))


def unmasked_exposure(sensitive: DataFrame, edges: DataFrame) -> DataFrame:
    """Columns that receive the values of sensitive columns without a masking step.

    ``sensitive`` has table_name, column_name and classification.  Returns the sensitive
    column, its classification, the reached column and the fewest edges between them.
    """
    open_edges = edges.where(
        "is_active AND source_column <> '*' AND target_column <> '*' AND relationship_type <> 'MASKED'"
    )
    column = lambda table, name: F.struct(F.col(table).alias("t"), F.col(name).alias("c"))
    links = open_edges.select(column("source_table", "source_column").alias("_from"), column("target_table", "target_column").alias("_to"))
    reached = reach(links, sensitive.select(column("table_name", "column_name").alias("node")))
    classes = sensitive.select(column("table_name", "column_name").alias("origin"), "classification").distinct()
    return reached.join(classes, "origin").select(
        F.col("origin.t").alias("source_table"), F.col("origin.c").alias("source_column"), "classification",
        F.col("node.t").alias("table_name"), F.col("node.c").alias("column_name"), F.col("depth").alias("hops"),
    )
