"""The corpus operators applied to whole tables: functions of (spark, base) returning one result row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.llm import bpe, decontamination, exact_dedup, language, near_dedup, passages, personal_data, pieces, secrets, toxicity
from linkwatch.llm.spans import count_of, listed


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand inside a 10-word passage of a benchmark item, and of which items."""
    found = decontamination.search(decontamination.build_index(table(spark, base, "documents")), table(spark, base, "benchmark"))
    n_hit = decontamination.covered("spans")
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
        "spans",
    )


def byte_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text they decode to, as digests; the file lies in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(table(spark, base, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_tokens(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of each document and the text they decode to, as digests; the model file lies in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(table(spark, base, "documents").select("doc_id", "text"), path).drop("text")
    return pieces.decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles; one document of each is kept."""
    return near_dedup.near_groups(table(spark, base, "documents"), words=3, percent=85)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents equal up to white space; the one with the smallest id is kept."""
    digest = F.sha2(exact_dedup.normalised(), 256)
    return exact_dedup.copy_groups(table(spark, base, "documents"), carry={"text_sha256": digest})


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the labelled documents is never learned from."""
    docs, out = table(spark, base, "documents"), toxicity.held_out("doc_id", 5, 0)
    model = toxicity.train(docs, table(spark, base, "labels"), ~out)
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is never learned from."""
    docs, out = table(spark, base, "documents"), toxicity.held_out("doc_id", 4, 2)
    found = language.predict(docs.select("doc_id", "text"), language.train(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the three basic kinds, and all spans."""
    found = secrets.find_secrets(table(spark, base, "documents"))
    return found.select(
        "doc_id",
        *(count_of("spans", kind).alias(f"n_{kind}") for kind in secrets.BASE),
        F.sha2(listed("spans", f"s.kind in {secrets.BASE}"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the four basic kinds, and all spans."""
    found = personal_data.find_personal_data(table(spark, base, "documents"))
    return found.select(
        "doc_id",
        *(count_of("spans", kind).alias(f"n_{kind}") for kind in personal_data.BASIC),
        F.sha2(listed("spans", f"s.kind in {personal_data.BASIC}"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that each document shares with others."""
    found = passages.repeated_passages(table(spark, base, "documents"))
    return found.withColumn("n_repeated", decontamination.covered("spans"))
