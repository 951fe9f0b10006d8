"""Turn a table of documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes each result to the session's shared folder and gives it to the next.
All stages but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.mixing import mix_documents
from encore.llm.ngram_join import without_near_copies
from encore.llm.outliers import sound_documents
from encore.llm.packing import pack_documents
from encore.llm.passages import without_shared_passages
from encore.plans.common import materialize, table_path


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves or are outliers of their source."""
    return sound_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, leave the one with the smallest id."""
    return without_near_copies(docs, n=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each passage that several documents share only in the first of them."""
    cut = without_shared_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources by weight; documents of sources below their target are repeated."""
    return mix_documents(docs, weights=(5, 2, 1), max_epochs=3)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' token pieces in sequences of 2048."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality rules", drop_junk),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
