"""Mixing sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies: the source's target over
its size. Documents are lined up by size, their expected copies are summed from the start, one
offset is added, and a document is emitted once for each whole number its stretch of the line
crosses. Lining them up by size spreads the choice evenly over short and long documents, so the
words taken come close to the target. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import checkpoint, stored

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)


def word_count(text: str = "text"):
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` for each source.

    Sources in code point order (null last) weigh ``weights``, repeating, and share the total
    size by weight. No target is above ``max_copies`` times its source's size; what is over is
    shared by weight among the others. With every source's limit divided by its weight, the
    limited sources are those with the smallest quotients, which gives the shares in one pass.
    The table has one row for each source and is handled as a whole.
    """
    everything = Window.partitionBy(F.lit(0))
    named = everything.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")).cast("double")
    limited = sizes.withColumn("_weight", weight).withColumn("_limit", (F.col("source_size") * max_copies).cast("double"))
    ranked = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    # The first source that stays within its limit sets the level of all that follow.
    shared = limited.withColumn("_level", level).withColumn("_open", F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level")))
    found = F.first("_open", ignorenulls=True).over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return shared.withColumn("_found", found).select(
        "source", "source_size", F.least("_limit", F.coalesce(F.col("_found") * F.col("_weight"), F.col("_limit"))).alias("target"))


def mixing_plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``, one row for each input row.

    ``copies`` is between 0 and ``max_copies``. The same rows give the same result in any
    order and partitioning; repeated rows are documents of their own. Documents without words
    take part but add nothing.
    """
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
    return _copies(sized, ["doc_id"], weights, max_copies, seed)


def _copies(sized: DataFrame, keys: list[str], weights: tuple[int, ...], max_copies: int, seed: int) -> DataFrame:
    """The rows with ``source_size, target, copies``; ``keys`` tell documents apart."""
    others = [c for c in sized.columns if c not in ("source", "size")]
    # Sort globally, then number the rows: the partition's number is in the upper bits.
    spread = sized.withColumn("_spread", F.xxhash64(F.lit(seed), *keys))
    order = [F.col("source").isNull(), F.col("source"), F.col("size"), F.col("_spread"), *map(F.col, keys)]
    line = checkpoint(spread.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    parts = line.groupBy("source", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, max_copies)
    # One row for each pair of a partition and a source that lies in it.
    offsets = starts.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("_part").alias("_p"), "_first", "_before", "source_size", "target")
    placed = line.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (part == F.col("_p")))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_copies)), F.col("target") / F.col("source_size"))).otherwise(F.lit(1.0))
    place = F.col("_row") - F.col("_first") + F.col("_before")
    # A multiple of 1/1024 stays exact when added to large sums.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1024)) / 1024
    crossed = F.floor(rate * (place + 1) + offset) - F.floor(rate * place + offset)
    return placed.select(*others, "source", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the plan says.

    Rows that repeat both ``doc_id`` and ``text`` count as one document.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    keyed = documents.select(F.struct(*columns).alias("_doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    sized = documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
    # Whole documents meet only the plan, which has ids, hashes and numbers; of documents that occur on several rows, one row is chosen.
    counted = sized.groupBy("_id", "_text").agg(F.min("source").alias("source"), F.max("size").alias("size"), F.count(F.lit(1)).alias("_rows"))
    plan = stored(_copies(counted, ["_id", "_text"], weights, max_copies, seed).filter("copies > 0").select(
        F.col("_id").alias("_i"), F.col("_text").alias("_t"), "_rows", "copies"), "mixing-plan")

    def taken(which: str) -> DataFrame:
        return keyed.join(plan.filter(which), F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_text") == F.col("_t")))

    chosen = taken("_rows = 1").select("_doc", "copies")
    if plan.filter("_rows > 1").head(1):
        repeated = taken("_rows > 1").groupBy("_i", "_t").agg(F.first("_doc").alias("_doc"), F.first("copies").alias("copies"))
        chosen = chosen.unionByName(repeated.select("_doc", "copies"))
    return chosen.select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")
