"""Exact duplicates, found by progressively finer keys.

Texts are equal when they are identical after every run of white space becomes one space. Most
texts differ in length already; those that share a length are compared by a fingerprint of their
beginning, and only texts that still share both are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import checkpoint, stored

PREFIX_CHARS = 256


def normalised(text: str = "text") -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _hashed(documents: DataFrame, hash_all: bool, columns: list[str]) -> DataFrame:
    """``columns`` with ``_shared`` (length and beginning are shared) and ``_hash``, the full
    hash, which is null for other texts unless ``hash_all`` is set."""
    text = documents.select(*columns, normalised().alias("_text"))
    keyed = text.withColumns({"_length": F.length("_text"), "_prefix": F.xxhash64(F.substring("_text", 1, PREFIX_CHARS))})
    keys = keyed.groupBy("_length", "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    lengths = keys.groupBy("_length").agg(F.sum("_n").alias("_same_length")).filter("_same_length > 1")
    # Written so that its size is known: while it is small, Spark sends it to the texts instead of
    # shuffling them.
    shared = stored(keys.filter("_n > 1").join(lengths, "_length", "left_semi")
                    .select(F.col("_length").alias("_l"), F.col("_prefix").alias("_p"), F.lit(True).alias("_shared")), "shared-beginnings")
    met = keyed.join(shared, (F.col("_length") == F.col("_l")) & (F.col("_prefix") == F.col("_p")), "left")
    full = F.sha2("_text", 256)
    return met.select(*columns, F.coalesce("_shared", F.lit(False)).alias("_shared"),
                      (full if hash_all else F.when(F.col("_shared"), full)).alias("_hash"))


def find_exact_duplicates(documents: DataFrame, hash_all: bool = False) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, one row for each input row.

    ``keep_id`` is the smallest ``doc_id`` among equal texts. If several rows of a group have
    that id (repeated rows), one of them is kept. A null id comes after all others. With
    ``hash_all``, ``text_sha256`` is also given for texts that need no full hash.
    """
    rows = checkpoint(_hashed(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), hash_all, ["doc_id"])
                      .withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("_row").alias("row"))
    groups = (rows.filter("_shared").groupBy(F.col("_hash").alias("_group"))
              .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_size")))
    shared = rows.filter("_shared").join(groups, F.col("_hash") == F.col("_group")).select(
        "doc_id", F.when(~F.col("_first.none"), F.col("_first.id")).alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_first.row")).alias("kept"), F.col("_hash").alias("text_sha256"))
    alone = rows.filter("not _shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), F.col("_hash").alias("text_sha256"))
    return shared.unionByName(alone)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row, that of the smallest ``doc_id``, for each distinct text.

    All columns are kept as they are. Texts that occur once are passed on without a shuffle of
    groups; of rows that repeat both id and text, an arbitrary one stays.
    """
    columns = documents.columns
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.col("doc_id").alias("_id"), "text")
    rows = _hashed(packed, False, ["_row", "_id"])
    shared = rows.filter("_shared")
    order = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"))
    firsts = shared.groupBy(F.col("_hash").alias("_group")).agg(F.min(order).alias("_first"))
    stay = (shared.join(firsts, (F.col("_hash") == F.col("_group")) & F.col("_id").eqNullSafe(F.col("_first.id")))
            .groupBy("_hash").agg(F.first("_row").alias("_row")))
    return rows.filter("not _shared").select("_row").unionByName(stay.select("_row")).select("_row.*")
