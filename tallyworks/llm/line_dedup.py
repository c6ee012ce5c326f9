"""Removing lines that a site repeats on many of its pages, and passages that pages share.

A line is boilerplate of a site by its share of that site's pages, not by its count over the
corpus: a notice on every page of a small site goes, a phrase that a thousand sites use once
stays. Pages with the same whole text count as one, so copies of a page don't turn its own
lines into boilerplate.

Long lines also count over the pages of all sites together. Unrelated pages agree the less often
the longer a line is, so the share that is allowed halves with each word. Such a passage is text
of its own, not boilerplate, so it stays on one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.key_filter import key_bits, marked
from tallyworks.workspace import stage

#: A line on more than this share of a site's pages is boilerplate,
MOST_PAGES = 0.02
#: if at least so many pages have it.
LEAST_PAGES = 5
#: Lines of more words than this also count over all sites; each further word halves their share.
SHORT_WORDS = 10
#: Lines of more words than this are repeated if two pages have them.
PASSAGE_WORDS = 50
#: Words are runs without spaces, or single characters of scripts that put no spaces between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"
#: Almost plain Latin text needs no pattern: its spaces tell the words.
_WORDS = f"IF(octet_length(line) > 1.2D * length(line), regexp_count(line, r'{_WORD}'), length(line) - length(replace(line, ' ', '')) + 1)"


def page_lines(pages: DataFrame) -> DataFrame:
    """The different lines of each page in ``pages`` (site, page, text), without spaces at their ends.

    Returns site, page, text_key (hash of the text), size (characters of the text), key (hash of the
    line), chars and words. Every page also has one row without a key.
    """
    split = "array_append(filter(array_distinct(transform(split(text, '\\n'), line -> trim(line))), line -> line <> ''), NULL)"
    # Hash and length come before the lines are spread out, so they are taken once a page.
    lines = pages.where("text IS NOT NULL").select("site", "page", F.xxhash64("text").alias("text_key"), F.length("text").alias("size"), F.expr(split).alias("lines"))
    lines = lines.select("site", "page", "text_key", "size", F.explode("lines").alias("line"))
    lines = lines.selectExpr("site", "page", "text_key", "size", "IF(line IS NULL, NULL, xxhash64(line)) AS key", "length(line) AS chars", f"{_WORDS} AS words")
    return lines.dropDuplicates(["page", "key"])


def boilerplate_lines(lines: DataFrame, share: float = MOST_PAGES, least: int = LEAST_PAGES) -> DataFrame:
    """The lines (page, key) that the page's site has on more than ``share`` of its pages, and on ``least`` at least."""
    counts = lines.where("key IS NOT NULL").groupBy("site", "key").agg(F.count("*").alias("pages")).where(f"pages >= {least}")
    totals = lines.where("key IS NULL").groupBy("site").agg(F.count("*").alias("total"))
    frequent = counts.join(totals, "site").where(f"pages > {share} * total").select("site", "key")
    return lines.join(frequent, ["site", "key"]).select("page", "key")


def repeated_passages(lines: DataFrame, share: float = MOST_PAGES, least: int = LEAST_PAGES) -> DataFrame:
    """The long lines (page, key) that a page repeats from a page of any site with another text.

    Every such line is left out for one text, where it stays. Lines on fewer than ``least`` texts
    are not counted between two texts that share over half of their length: those are copies of one
    another as a whole, and without the lines in common they could not be recognized as such.
    """
    long = lines.where(f"words > {SHORT_WORDS}").select("text_key", "size", "key", "chars", "words").distinct()
    total = long.select("text_key").distinct().count()
    found = long.groupBy("key").agg(F.count("*").alias("pages"), F.max("words").alias("words"), F.min(F.struct("text_key", "size")).alias("first"))
    found = found.where(f"pages >= IF(words > {PASSAGE_WORDS}, 2, {least}) AND pages > {share * total} / pow(2, words - {SHORT_WORDS})")
    shared = long.join(found.select("key", "pages", "first"), "key").where("text_key <> first.text_key").groupBy("text_key", "size", "first")
    shared = shared.agg(F.sum("chars").alias("common"), F.collect_list(F.struct("key", "pages")).alias("found"))
    counted = f"filter(found, x -> x.pages >= {least} OR common <= greatest(size, first.size) / 2).key"
    passages = shared.select("text_key", F.explode(F.expr(counted)).alias("key"))
    return lines.where("key IS NULL").select("page", "text_key").join(passages, "text_key").select("page", "key")


def drop_boilerplate(docs: DataFrame, host: Column | str, share: float = MOST_PAGES, least: int = LEAST_PAGES) -> DataFrame:
    """``docs`` without the lines that their site repeats, and with repeated passages on one page only.

    ``host`` gives the site of a document; documents without one form a site. Returns a row for
    each row of ``docs``: document (all its columns as they were, as a struct), text (without
    these lines; others keep their order and spaces) and dropped_lines.

    Lines are equal if they are so but for spaces at their ends. Blank lines are never dropped.
    A null text stays null; a page of nothing but boilerplate keeps an empty text.

    Only texts that lose lines are moved between tasks, and a few more.
    """
    spark = docs.sparkSession
    site = F.xxhash64(F.col(host) if isinstance(host, str) else host)
    rows = docs.select(F.struct("*").alias("document"), site.alias("site"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("page", F.xxhash64("site", "text"))
    lines = stage(spark, page_lines(rows), "page-lines")
    dropped = boilerplate_lines(lines, share, least).unionByName(repeated_passages(lines, share, least))
    dropped = stage(spark, dropped.groupBy("page").agg(F.collect_set("key").alias("keys")), "dropped-lines")
    rows = rows.withColumn("bits", key_bits(dropped.select(F.col("page").alias("key"))))
    touched = rows.where(marked("page", "bits")).drop("bits").join(dropped, "page", "left")
    kept = "filter(split(text, '\\n'), line -> NOT array_contains(keys, xxhash64(trim(line))))"
    touched = touched.select(
        "document",
        F.expr(f"IF(keys IS NULL, text, array_join({kept}, '\\n'))").alias("text"),
        F.expr(f"IF(keys IS NULL, 0, size(split(text, '\\n')) - size({kept}))").alias("dropped_lines"),
    )
    return rows.where(f"NOT {marked('page', 'bits')}").select("document", "text", F.lit(0).alias("dropped_lines")).unionByName(touched)
