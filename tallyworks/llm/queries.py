"""The corpus operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.clusters import cluster_vectors
from tallyworks.llm.collocations import collocations
from tallyworks.llm.decontamination import contamination
from tallyworks.llm.line_dedup import drop_boilerplate
from tallyworks.llm.near_duplicates import near_duplicate_groups
from tallyworks.llm.packing import pack_texts
from tallyworks.llm.quality import quality_scores
from tallyworks.llm.secrets import scan_files
from tallyworks.llm.sharding import mixture_shards
from tallyworks.llm.toxicity import fit_scorer, toxicity
from tallyworks.llm.url_filter import Rule, judge_urls, redirect_links
from tallyworks.llm.vector_search import nearest_vectors
from tallyworks.workspace import work_dir

#: Which sites and sections of them are taken or left out.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=85).select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens; a row for each piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_texts(_table(spark, folder, "documents"), vocabulary).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that repeat ten consecutive words of a benchmark item."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs = _table(spark, folder, "documents")
    third = F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3")
    scorer = fit_scorer(docs, _table(spark, folder, "labels").where(third != 1))
    scored = toxicity(docs, scorer)
    return scored.select("doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


#: Of a vector with components x: none of them is null or non-finite.
_FINITE = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    steps = "transform(embedding, x -> floor(256 * CAST(x AS DOUBLE))) AS vector"
    vectors = _table(spark, folder, "embeddings").where(_FINITE).selectExpr("vec_id AS id", steps)
    return nearest_vectors(vectors, vectors.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of equal row counts and the corpus' mixture of sources."""
    dealt = mixture_shards(_table(spark, folder, "documents"), "source", 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is taken, by rules on its url and those of its aliases."""
    pages = _table(spark, folder, "pages")
    return judge_urls(pages, redirect_links(pages), URL_RULES)


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    found = drop_boilerplate(_table(spark, folder, "documents"), "source")
    return found.select("document.doc_id", "document.source", "text", "dropped_lines")


def page_facts() -> list[Column]:
    """What is known about a page: its language, source and length."""
    return [F.col("lang"), F.col("source"), F.floor(F.log2(F.greatest(F.col("n_chars"), F.lit(1)).cast("double")))]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from its text and from its page."""
    scored = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), page_facts())
    return scored.withColumn("keep", F.col("score") >= 0.5)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return collocations(_table(spark, folder, "documents"), longest=4, least=30, covered=80, top=2000)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components in eight clusters, in steps of 1/1024."""
    steps = "transform(embedding, x -> floor(1024 * CAST(x AS DOUBLE))) AS vector"
    vectors = _table(spark, folder, "embeddings").where(f"size(embedding) = 64 AND {_FINITE}").selectExpr("vec_id AS id", steps)
    return cluster_vectors(vectors, clusters=8, rounds=10, seed=3).withColumnRenamed("id", "vec_id")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document. With the ``ledger`` of an earlier run, only texts that are new are scanned."""
    files = _table(spark, folder, "documents").select("doc_id", "text")
    found = scan_files(files, ledger or work_dir(spark, "secret-ledger"))
    base = ("assign", "access", "hex")
    spans = "array_join(transform({}, x -> concat_ws(':', x.rule, x.start, x.end)), ',')"
    counts = [F.expr(f"CAST(size(filter(findings, x -> x.rule = '{rule}')) AS LONG) AS n_{rule}") for rule in base]
    digest = F.sha2(F.expr(spans.format(f"filter(findings, x -> x.rule IN {base})")), 256).alias("base_sha256")
    return found.select("file.doc_id", *counts, digest, F.expr(spans.format("findings")).alias("spans"))
