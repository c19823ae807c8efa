"""Prepare the documents table for training: language, near duplicates, benchmark leaks, packing.

Every stage takes the documents that the one before it kept, written as
Parquet, and all but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontaminate import find_contamination
from carelake.llm.language import fit_language_model, held_out, identify_languages
from carelake.llm.neardup import near_duplicates
from carelake.llm.packing import default_tokenizer, pack_documents
from carelake.session import new_run_dir


#: The classifier's score below which a text counts as no known language, and the characters it takes to judge so.
#: Texts in one or several known languages score above 0.6, random letters and unknown scripts below 0.2, however many languages there are.
LEAST_SCORE, JUDGED_CHARS = 0.3, 100


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a number of its own for every row of the files, the same each time they are read.

    The columns of a document cannot tell rows apart: ids may repeat or be null.
    """
    found = docs.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_index"))
    files = sorted(r.row_file for r in found.select("row_file").distinct().toLocalIterator())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "file_number long, row_file string")
    # One row per file: sent to all tasks, so that no text moves.
    return found.join(F.broadcast(numbers), "row_file").select(*docs.columns, F.expr("shiftleft(file_number, 36) + row_index").alias("row_key"))


def keyed_texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the row's key in place of the document's id."""
    return rows.select(F.col("row_key").alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter, and longer ones that resemble none of the languages known from labels.

    Where no labels are there to learn from, every text with a letter stays.
    """
    model = fit_language_model(docs.where(~held_out()))
    rows = numbered(docs).where(F.col("text").rlike(r"\p{L}"))
    if model.languages:
        longer = keyed_texts(rows).where(F.length("text") >= JUDGED_CHARS)
        strange = identify_languages(longer, model).where(F.col("score") < LEAST_SCORE)
        rows = rows.join(strange.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti")
    return rows.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id."""
    rows = numbered(docs)
    groups = near_duplicates(keyed_texts(rows)).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = numbered(docs)
    leaking = find_contamination(keyed_texts(rows), spark.read.parquet(f"{folder}/benchmark.parquet")).where(F.size("spans") > 0)
    return rows.join(leaking.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences, with the token ids of every piece."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written below the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
