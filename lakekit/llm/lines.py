"""Near-duplicate lines: one line of every group of similar ones stays.

Lines are compared without outer blanks, as sets of character shingles that start at
every character.  Every distinct line gets a MinHash signature; lines that agree on one
of several bands of it are candidates, and the exact Jaccard similarity of the shingle
sets decides.  Linked lines form groups, and the whole corpus keeps only the first line
of each group.

All steps are built-in column functions.  Equal lines collapse before any
comparison, and within a band every line is first compared with the two leaders
of its bucket, so a boilerplate line with a million copies or variants costs a few rows
per copy, not pairs.  Lines of a bucket that are in different groups after that are
compared with each other, once for all bands, in chunks that spread over the tasks.
This work grows with the square of a bucket of unlike lines, its output does not.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.components import components
from lakekit.llm.sieve import likely_in
from lakekit.session import store

# Characters in a shingle.
SHINGLE = 8
# Values in a signature, and the bands drawn from them.
VALUES, BANDS, BAND_VALUES = 24, 10, 4
# Shingles that enter the signature of a line together.
STEP = 4
# Lines of a bucket that meet in one comparison are at most about twice this number.
CHUNK = 1024
BLANKS = " \t\r\x0b\x0c"


def _shingle_at(wide: Column, at: Column) -> Column:
    """The shingle at a byte of a line in UTF-32; shingles at the end of the line are shorter."""
    return F.substring(wide, at, F.lit(4 * SHINGLE))


def _starts(wide: Column) -> Column:
    return F.sequence(F.lit(1), F.octet_length(wide), F.lit(4))


def shingle_set(line: Column) -> Column:
    """Hashes of the distinct character shingles of a line that is not empty."""
    hashes = lambda wide: F.transform(_starts(wide), lambda at: F.xxhash64(_shingle_at(wide, at)))
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), hashes)[0])


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """One row per line that is not blank: the columns besides ``text``, ``at``, ``line`` and ``key``."""
    rest = [c for c in docs.columns if c != text]
    return docs.select(*rest, F.posexplode(F.split(text, "\n")).alias("at", "line")).withColumn(
        "line", F.btrim("line", F.lit(BLANKS))
    ).where("line <> ''").withColumn("key", F.xxhash64("line"))


def _signatures(docs: DataFrame) -> DataFrame:
    """MinHash values of every distinct line, by its ``key``.

    One hash per shingle serves all values: flipping fixed bits of it gives another
    order of the shingles, and the smallest in that order is the value.  A row has several
    shingles, as updating the values costs more than finding the smallest of a few; at the
    end of a line the last one repeats.
    """
    rng = random.Random(1)
    flips = [(i * (1 << 32) // VALUES + rng.randrange((1 << 32) // VALUES)) - (1 << 31) for i in range(VALUES)]
    starts = F.sequence(F.lit(1), F.octet_length("wide"), F.lit(4 * STEP))
    at = [F.least(F.col("start") + 4 * i, F.octet_length("wide") - 3) for i in range(STEP)]
    hashed = (
        _lines(docs, "text").select("key", F.encode("line", "UTF-32").alias("wide"))
        .select("key", "wide", F.explode(starts).alias("start"))
        .select("key", *[F.hash(_shingle_at(F.col("wide"), start)).alias(f"h{i}") for i, start in enumerate(at)])
    )
    smallest = [F.least(*[F.col(f"h{i}").bitwiseXOR(F.lit(flip)) for i in range(STEP)]) for flip in flips]
    return hashed.groupBy("key").agg(*[F.min(value).alias(f"v{i}") for i, value in enumerate(smallest)])


def similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of similar distinct lines in the ``text`` of ``docs``: ``key`` and ``group``.

    Lines without a similar one are left out.
    """
    rng = random.Random(2)
    bands = [F.xxhash64(F.lit(b), *[f"v{i}" for i in rng.sample(range(VALUES), BAND_VALUES)]) for b in range(BANDS)]
    banded = store(_signatures(docs).select("key", F.array(*bands).alias("bands")), "line-bands").select(
        "key", "bands", F.explode("bands").alias("band")
    )
    leaders = store(
        banded.groupBy("band").agg(F.min("key").alias("leader"), F.max("key").alias("other"), F.count(F.lit(1)).alias("lines"))
        .where("leader <> other").select("band", F.explode(F.array("leader", "other")).alias("leader"), "lines"),
        "line-leaders",
    )
    pairs = store(
        likely_in(banded, "band", leaders.select("band").distinct()).join(leaders, "band").where("key <> leader").select("key", "leader").distinct(),
        "line-pairs",
    )
    wanted = pairs.select("key").unionByName(pairs.select(F.col("leader").alias("key"))).distinct()
    texts = store(likely_in(_lines(docs, "text").select("key", "line"), "key", wanted).dropDuplicates(["key"]), "line-texts")
    both = F.array(F.struct(shingle_set(F.col("line")).alias("a"), shingle_set(F.col("leader_line")).alias("b")))
    linked = (
        pairs.join(texts, "key").join(texts.select(F.col("key").alias("leader"), F.col("line").alias("leader_line")), "leader")
        .where(F.exists(both, lambda sets: _similar(sets["a"], sets["b"], threshold))).select("key", "leader")
    )
    groups = store(components(linked, "key", "leader"), "line-groups")
    # The leaders have met all others, so only buckets with two more lines are left.
    crowded = leaders.where("lines > 3").groupBy("band").agg(
        F.min("leader").alias("first"), F.max("leader").alias("last"), F.ceil(F.max("lines") / CHUNK).alias("chunks")
    )
    members = store(
        likely_in(banded, "band", crowded.select("band")).join(crowded, "band").where("key <> first AND key <> last").drop("first", "last")
        .join(groups.withColumnRenamed("id", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")),
        "line-buckets",
    )
    across = store(_links_across(members, texts, threshold), "line-links")
    return components(groups.unionByName(across), "id", "root").select(F.col("id").alias("key"), F.col("root").alias("group"))


def _similar(a: Column, b: Column, threshold: float) -> Column:
    """Whether two sets have at least this Jaccard similarity; sizes that rule it out are seen first.

    The condition is solved for the common elements, as finding them is most of the work
    and a filter would do it again for every mention.  Counts are whole numbers, so the
    small allowance only keeps rounding from losing a pair at exactly the threshold.
    """
    fits = F.least(F.size(a), F.size(b)) >= threshold * F.greatest(F.size(a), F.size(b)) - 1e-6
    needed = threshold / (1 + threshold) * (F.size(a) + F.size(b)) - 1e-6
    return fits & (F.size(F.array_intersect(a, b)) >= needed)


def _links_across(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Groups with similar lines in a common bucket, as ``id`` and ``root``.

    ``members`` has the ``key``, ``root`` (group) and all ``bands`` of every line of a ``band``
    but its leaders, and the ``chunks`` its bucket is cut into.  Every pair of chunks meets
    once, and two lines are compared only in the first band they share.
    """
    mixed = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    lines = members.join(mixed, "band", "left_semi").withColumn("chunk", F.pmod(F.xxhash64("key", F.lit(3)), F.col("chunks")))
    left = lines.select(
        "band", F.col("chunk").alias("low"), F.explode(F.sequence("chunk", F.col("chunks") - 1)).alias("high"),
        F.col("key").alias("a"), F.col("root").alias("id"), F.col("bands").alias("a_bands"),
    )
    right = lines.select(
        "band", F.explode(F.sequence(F.lit(0).cast("long"), "chunk")).alias("low"), F.col("chunk").alias("high"),
        F.col("key").alias("b"), "root", F.col("bands").alias("b_bands"),
    )
    meeting = ["band", "low", "high"]
    apart = (F.col("id") != F.col("root")) & ((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    meet = apart & (F.array_intersect("a_bands", "b_bands")[0] == F.col("band"))
    # Only lines that meet another one get a set.  They travel as text, which is much smaller.
    a_lines = _meeting(left, right, meeting, meet).join(texts.withColumnRenamed("key", "a"), "a")
    b_lines = _meeting(right, left, meeting, meet).join(texts.withColumnRenamed("key", "b"), "b")
    a_sets = a_lines.repartition(*meeting).select(*meeting, "a", "id", "a_bands", shingle_set(F.col("line")).alias("a_set"))
    b_sets = b_lines.repartition(*meeting).select(*meeting, "b", "root", "b_bands", shingle_set(F.col("line")).alias("b_set"))
    similar = _similar(F.col("a_set"), F.col("b_set"), threshold)
    # Sets are many times larger than the text that their size is judged by, so none are broadcast.
    return a_sets.join(b_sets.hint("merge"), meeting).where(meet & similar).select("id", "root").distinct()


def _meeting(lines: DataFrame, others: DataFrame, on: list[str], meet: Column) -> DataFrame:
    """The ``lines`` that have another one to be compared with."""
    renamed = others.withColumnsRenamed({c: f"_{c}" for c in on})
    same = [F.col(c) == F.col(f"_{c}") for c in on]
    return lines.join(renamed, [*same, meet], "left_semi")


def dedupe_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each group of similar lines reduced to its first line in the corpus.

    The first line is the one in the smallest id (NULL ids last), highest up.  Adds
    ``lines`` and ``lines_removed``, in place of columns of these names.  Blank lines always stay, and so do NULL and empty
    texts; rows with the same id and text lose the same lines.
    """
    row_key = F.xxhash64(id_col, text_col)
    texts = docs.select(row_key.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = similar_lines(texts.select("text"), threshold)
    places = _lines(texts, "text").select("key", F.struct(F.col("id").isNull().alias("last"), "id", "row", "at").alias("place"))
    grouped = store(places.join(groups, "key", "left").select(F.coalesce("group", "key").alias("group"), "place"), "line-places")
    repeated = grouped.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("end")).where("first <> end")
    removed = (
        grouped.join(repeated.select("group", "first"), "group").where("place <> first")
        .groupBy(F.col("place.row").alias("_row")).agg(F.collect_set("place.at").alias("_gone"))
    )
    split = F.split(text_col, "\n")
    kept = F.filter(split, lambda line, i: ~F.array_contains("_gone", i))
    return (
        docs.withColumn("_key", row_key).join(removed, F.col("_key") == F.col("_row"), "left")
        .select(
            *[F.when(F.col("_gone").isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(c)
              for c in docs.columns if c not in ("lines", "lines_removed")],
            F.when(F.col(text_col).isNull(), 0).otherwise(F.size(split)).alias("lines"),
            F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("lines_removed"),
        )
    )
