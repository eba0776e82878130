"""The operators applied to whole tables: each job takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import round_trips
from tidewater.llm.exact_duplicates import find_exact_duplicates
from tidewater.llm.host_rules import judge_documents
from tidewater.llm.language_model import score_by_own_model
from tidewater.llm.mixture import mixing_plan
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.page_text import extract_pages
from tidewater.llm.ranked_search import build_index, search
from tidewater.llm.repeated_lines import drop_repeated_lines
from tidewater.llm.repeated_passages import remove_repeats
from tidewater.llm.token_files import documents_through_files
from tidewater.llm.toxicity import score_toxicity
from tidewater.llm.whitening import whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents_by_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document, and whether it and its host pass the quality rules."""
    return judge_documents(_table(spark, tables_dir, "documents"))


def documents_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stands for its text, and the text's digest."""
    return find_exact_duplicates(_table(spark, tables_dir, "documents"), hash_all=True)


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    plan = mixing_plan(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def documents_as_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document in binary token files, read back from them."""
    return documents_through_files(_table(spark, tables_dir, "documents"))


def documents_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document and digests of its ids and of the text decoded from them."""
    return round_trips(_table(spark, tables_dir, "documents"))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its group of near duplicates and whether it is the one that stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the folder's labels."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def documents_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a model of the corpus, beside an add-one baseline."""
    return score_by_own_model(_table(spark, tables_dir, "documents"))


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(_table(spark, tables_dir, "pages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what is left."""
    return remove_repeats(_table(spark, tables_dir, "documents"))


def benchmark_nearest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to find leaked test passages."""
    return search(build_index(_table(spark, tables_dir, "documents")), _table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines and of those dropped, and a digest of what is left of each document."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents"))


def embeddings_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each vector and component, with the component's share and the result's error."""
    found = whiten(_table(spark, tables_dir, "embeddings"))
    each = found.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "own"))
    return each.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error")
