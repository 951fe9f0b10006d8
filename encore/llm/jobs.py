"""Ready-made corpus jobs over a folder of tables.

Each job takes the session and a folder that holds ``documents.parquet`` (and,
where it says so, ``labels.parquet`` or ``embeddings.parquet``), covers the
whole table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.alignment import align_tokens, link_support, pair_counts
from encore.llm.benchmarks import benchmark_hits
from encore.llm.forest import near_vectors
from encore.llm.grades import grade_documents, learn_grades
from encore.llm.language import identify_languages, learn_languages
from encore.llm.licences import licence_scan
from encore.llm.mixing import mix_report
from encore.llm.ngram_join import similar_documents
from encore.llm.outliers import quality_report
from encore.llm.packing import pack_documents
from encore.llm.passages import shared_passages
from encore.llm.sequences import token_sequences
from encore.plans.common import materialize, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources, weighing 5, 2 and 1 in turn, takes of each document."""
    mixed = mix_report(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that name theirs.

    The last fifth, by a checksum of the document id, is marked held_out, so
    the accuracy on it can be measured.
    """
    docs = _table(spark, tables_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    model = learn_languages(docs.where(fold != 0))
    found = identify_languages(docs, model, keep={"doc_id": "doc_id"})
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are a known licence text or have a licence notice as a line."""
    return licence_scan(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return shared_passages(_table(spark, tables_dir, "documents")).drop("checksum")


def near_identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    found = similar_documents(_table(spark, tables_dir, "documents"), n=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of every document: 0 junk, 1 readable but toxic, 2 good; selected if good with a probability of 0.7 or more.

    Learned from the quality and toxicity marks in ``labels``.
    """
    docs = _table(spark, tables_dir, "documents")
    grade = F.greatest(F.lit(0), 2 * F.col("quality") - F.col("toxic"))
    marks = _table(spark, tables_dir, "labels").where("quality IS NOT NULL AND toxic IS NOT NULL")
    model = learn_grades(docs, marks.withColumn("grade", grade))
    return grade_documents(docs, model, least_grade=2, least_probability=0.7)


def near_identical_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of vectors in ``embeddings`` with equal labels and a cosine of 0.93 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.93)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is sound for its language and source."""
    report = quality_report(_table(spark, tables_dir, "documents"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select("doc_id", *base, "base_failed", "kept", "distance")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids, ready for a training loader."""
    return token_sequences(_table(spark, tables_dir, "documents"), length=2048)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece when all documents are packed into the fewest sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), capacity=2048)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in ``benchmark``, and a digest of the items it comes from."""
    hits = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    aligned = align_tokens(_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-documents")
    support = link_support(aligned, materialize(pair_counts(aligned), "link-counts"))
    return aligned.join(support, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
