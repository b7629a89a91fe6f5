"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of tables. ``run`` writes every stage's result as Parquet and
reads it again, so a failed run loses one stage at most and no lineage grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.decontamination import decontaminate
from telemetra.llm.line_dedup import remove_repeated_passages
from telemetra.llm.near_duplicates import near_duplicate_classes
from telemetra.llm.packing import pack_documents
from telemetra.llm.quality import judge, text_statistics
from telemetra.session import new_work_dir
from telemetra.sources.files import table_path

#: Columns that the stages read.
USED = ("doc_id", "text", "lang", "source")


def rows_where(docs: DataFrame, condition: str, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose results of ``operator`` meet the condition; their other columns stay, whatever their names."""
    names = [c if c in USED else f"column_{n}" for n, c in enumerate(docs.columns)]
    return operator(docs.toDF(*names)).where(condition).select(*names).toDF(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return rows_where(docs, "kept", lambda texts: judge(text_statistics(texts)))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages that earlier documents have; a document goes when nothing else was in it."""
    left = rows_where(docs, "size(cuts) = 0 or text rlike '[^\\\\s\\\\p{Punct}]'", remove_repeated_passages)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return rows_where(docs, "first", near_duplicate_classes)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark texts."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return rows_where(docs, "not contaminated", lambda texts: decontaminate(texts, benchmark))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table through all stages."""
    folder, docs = new_work_dir(spark, "corpus"), spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
