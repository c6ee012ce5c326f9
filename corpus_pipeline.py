"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: toxic documents go, lines that a source
repeats go, one document of each group of near duplicates stays, documents with benchmark
passages go, and what remains is packed into sequences of token ids.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; all but the last
return the columns of documents. :func:`run` writes each stage's result as Parquet and reads it
for the next, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import WINDOW, benchmark_matches
from tallyworks.llm.key_filter import key_bits, marked
from tallyworks.llm.line_dedup import drop_boilerplate
from tallyworks.llm.near_duplicates import near_duplicate_groups
from tallyworks.llm.packing import pack_texts
from tallyworks.llm.toxicity import fit_scorer, toxicity
from tallyworks.workspace import stage

MOST_TOXIC = 0.7


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without the rows whose hash of doc_id and text is a doc_key of ``dropped``.

    Texts that certainly stay are not moved.
    """
    dropped = stage(spark, dropped.select("doc_key").distinct(), purpose)
    marks = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("doc_key"))
    marks = marks.withColumn("bits", key_bits(dropped.select(F.col("doc_key").alias("key"))))
    stay = marks.where(f"NOT {marked('doc_key', 'bits')}").select("document.*")
    return stay.unionByName(marks.where(marked("doc_key", "bits")).drop("bits").join(dropped, "doc_key", "left_anti").select("document.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    scorer = fit_scorer(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(spark, docs, toxicity(docs, scorer).where(f"score >= {MOST_TOXIC}"), "toxic-documents")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines out of documents that their source repeats on many pages."""
    cleaned = drop_boilerplate(docs, "source")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest doc_id.

    Documents without words are no duplicates. Of equal rows with one doc_id, one stays.
    """
    groups = stage(spark, near_duplicate_groups(docs, width=5, percent=80).where("group_key IS NOT NULL"), "document-groups")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")
    first = groups.groupBy("group_key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    kept = _without(spark, docs, groups.join(first, "group_key").where("doc_key <> first.doc_key"), "repeated-documents")
    twice = stage(spark, groups.groupBy("doc_key").count().where("count > 1"), "repeated-rows")
    if twice.isEmpty():
        return kept
    key = F.xxhash64(kept["doc_id"], kept["text"]) == twice["doc_key"]
    return kept.join(twice, key, "left_anti").unionByName(kept.join(twice, key, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that have ten consecutive words of a benchmark item."""
    _, matches = benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(spark, docs, matches.where(f"exact AND length >= {WINDOW}"), "contaminated-documents")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all documents into training sequences; a row for each piece, with its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_texts(docs, vocabulary).drop("loss_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, folder), name.replace(" ", "-"))
    return docs
