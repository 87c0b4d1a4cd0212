"""From raw documents to token ids of a clean corpus.

STAGES run in order; each works on what the one before kept, which is written as
Parquet and read again in between. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession

from linkwatch.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from linkwatch.llm.tables import file_place, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_copies(docs, file_place(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs, file_place(docs))


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"), file_place(docs))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document, for the byte-level tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(docs.select("doc_id", "text", "lang", "source"), path).drop("text")


#: Documents that travel between Spark and Python at a time; their texts are long.
BATCH = 1000


def sized(stage):
    """``stage`` with at most BATCH documents held at once on either side of a Python step, and its tables packed tightly."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
        spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
        return stage(spark, docs, base)

    return run_stage


STAGES = [(name, sized(stage)) for name, stage in [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_texts),
    ("tokens", tokenize),
]]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
