"""Finding secrets in every version of every file, each content once.

Contents are known by their SHA-256. A ledger, kept as a table, has for each content the rules
that have looked at it, with their version, and what they found. A run scans only contents that
some rule has not seen in its present version, and joins the findings back to all files with
that content. So copies, unchanged files and old versions cost a hash, and a new rule is run
alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.key_filter import key_bits, marked
from tallyworks.workspace import stage


class Rule(NamedTuple):
    """What counts as a secret: a match of ``pattern`` whose ``group`` has at least ``least`` characters.

    Matches are the leftmost ones that don't overlap; those that are too short are dropped
    afterwards. Whoever changes a rule gives it a new version.
    """

    name: str
    version: int
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", 1, r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    # Private keys in text form, signed web tokens, and passwords inside addresses.
    Rule("key", 1, r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("jwt", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url", 1, r"://[^\s/:@]+:[^\s/@]+@"),
)

_FINDINGS = "array<struct<rule: string, version: int, start: int, end: int>>"
_LEDGER = f"blob binary, rules array<string>, findings {_FINDINGS}"
_FINDING = pa.struct([("rule", pa.string()), ("version", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def find_secrets(text: str, rules: Sequence[Rule]) -> list[tuple[str, int, int, int]]:
    """Rule, version, start and end (in characters) of all secrets, by start, then in the order of the rules."""
    found = []
    for place, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text):
            if len(match[rule.group]) >= rule.least:
                found.append((match.start(), place, match.end(), rule))
    return [(rule.name, rule.version, start, end) for start, _, end, rule in sorted(found, key=lambda x: x[:3])]


def _scanned(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    by_key = {f"{r.name}@{r.version}": r for r in rules}
    for batch in batches:
        wanted = batch.column("rules").to_pylist()
        found = [find_secrets(text, [by_key[key] for key in keys]) for text, keys in zip(batch.column("text").to_pylist(), wanted)]
        rows = [[dict(zip(("rule", "version", "start", "end"), x)) for x in each] for each in found]
        yield pa.record_batch([batch.column("blob"), pa.array(rows, pa.list_(_FINDING))], names=["blob", "findings"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All entries of the ledger: blob (SHA-256), rules (``name@version``) and findings. Several may have one blob."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_files(files: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of ``files`` with the secrets of its whole text.

    ``files`` has text and any other columns but maps, such as a path and a version. New
    contents are entered in ``ledger``, a folder that only this function writes to. Returns
    file (a struct of the other columns, as they were), blob (SHA-256 of the text) and findings:
    an array of rule, version, start and end (in characters, end exclusive), by start and then
    in the order of ``rules``.

    Null texts have no blob and no findings, empty ones no findings. Equal texts have equal
    findings. An empty table gives no rows. A run that was stopped may simply run again.
    """
    spark = files.sparkSession
    keys = [f"{r.name}@{r.version}" for r in rules]
    listed = f"array({', '.join(map(repr, keys))})"
    others = [F.col(f"`{c}`") for c in files.columns if c != "text"]
    hashed = files.select(
        F.struct(*others).alias("file") if others else F.lit(None).alias("file"),
        F.expr("unhex(sha2(CAST(text AS BINARY), 256))").alias("blob"),
        F.xxhash64(*others, "text").alias("place"),
    )
    hashed = stage(spark, hashed, "file-hashes")
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    # One file speaks for each content.
    new = hashed.where("blob IS NOT NULL").groupBy("blob").agg(F.min("place").alias("key")).join(seen, "blob", "left")
    new = new.select("blob", "key", F.expr(f"array_except({listed}, coalesce(seen, CAST(array() AS ARRAY<STRING>)))").alias("rules"))
    new = stage(spark, new.where("size(rules) > 0"), "unseen-contents")
    # A row for each set of rules that some content still lacks.
    lacking = [r[0] for r in new.select("rules").distinct().collect()]
    if lacking:
        texts = files.select(F.col("text").cast("string"), F.xxhash64(*others, "text").alias("place"))
        wanted = []
        for k, lacked in enumerate(lacking):
            each = F.array(*map(F.lit, lacked))
            texts = texts.withColumn(f"bits{k}", key_bits(new.where(F.col("rules") == each)))
            wanted.append(F.when(F.expr(marked("place", f"bits{k}")), each).otherwise(F.expr("CAST(array() AS ARRAY<STRING>)")))
        texts = texts.select("text", reduce(F.array_union, wanted).alias("rules")).where("text IS NOT NULL AND size(rules) > 0")
        texts = texts.select(F.expr("unhex(sha2(CAST(text AS BINARY), 256))").alias("blob"), "text", "rules")
        found = map_batches(texts, partial(_scanned, rules=tuple(rules)), f"blob binary, findings {_FINDINGS}")
        # The filter lets a few other texts through; what was asked for is entered, once.
        asked = "filter(findings, x -> array_contains(rules, concat(x.rule, '@', x.version)))"
        entries = found.where("size(findings) > 0").dropDuplicates(["blob"])
        entries = new.join(entries, "blob", "left").selectExpr("blob", "rules", f"coalesce({asked}, CAST(array() AS {_FINDINGS})) AS findings")
        entries.write.mode("append").parquet(ledger)
    now = "array_position({}, concat(x.rule, '@', x.version))".format(listed)
    known = read_ledger(spark, ledger).select("blob", F.explode("findings").alias("x")).where(f"{now} > 0").distinct()
    known = known.groupBy("blob").agg(F.expr(f"transform(array_sort(collect_list(struct(x.start, {now} AS place, x))), y -> y.x) AS findings"))
    return hashed.join(known, "blob", "left").select("file", "blob", F.expr(f"coalesce(findings, CAST(array() AS {_FINDINGS})) AS findings"))
