"""Preparing a training corpus: a list of stages, each of which turns documents into documents.

``run`` applies them to the ``documents`` table of a folder. Every stage's result is written as
Parquet in the shared folder and read again, so that a later failure does not repeat earlier work.
The stages have the form ``stage(spark, docs, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.bpe import round_trips
from tidewater.llm.exact_duplicates import drop_exact_duplicates
from tidewater.llm.mixture import mix_documents
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.storage import stored
from tidewater.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the folder's labels rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, whose shingles overlap by 80 % or more."""
    return drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return round_trips(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
