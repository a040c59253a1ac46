"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; ``run`` stores
each result and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysettle.llm import jaccard, mixing, packing, quality, toxicity
from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets through."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier lets through."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of those that share four fifths of their runs of five words."""
    return jaccard.keep_one_per_group(docs, percent=80, shingle=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts in the amounts that the sources' target weights ask for; some stand there twice."""
    return mixing.mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each text stands in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of a folder of tables."""
    store = RunStore.fresh(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return docs
