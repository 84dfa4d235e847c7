"""Removing lines that a site repeats on many of its pages.

Pages are grouped by host. The number of pages with a line, divided by the
number of pages of the host, tells navigation and notices from content: lines above a
ratio go, from every page. Pages with the same lines count as one, so that copies
of a page don't turn its content into boilerplate. A line must also be on three pages or more,
since on a host of few pages every line is above any ratio. Each page counts a line once, so
the counts are summed before any shuffle and a very common line or host is no hot
spot. A host's list of such lines is short by itself: it holds at most as many lines
as an average page has, divided by the ratio.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.session import run_dir

#: A line on more than this share of a host's pages is boilerplate.
RATIO = 0.05
#: And it must be on this many pages, so that hosts with few pages keep theirs.
MIN_PAGES = 3

#: What is never closed takes the rest of the page, as in a browser, so no pattern reads a page again and again.
UNSEEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
INLINE = r"(?i)</?(?:a|abbr|b|code|em|i|small|span|strong|sub|sup|u)\b[^>]*+(?:>|\z)"
#: Any other tag parts lines.
TAG = r"<(?=[A-Za-z/!?])[^>]*+(?:>|\z)"
#: Stands for such a tag until the white space around it is gone.
BREAK = "\0"


@F.pandas_udf(StringType())
def decode_entities(texts: pd.Series) -> pd.Series:
    """Characters for entities such as ``&amp;`` and ``&#8217;``."""
    return texts.map(html.unescape, na_action="ignore")


def host_of(url: Column) -> Column:
    """The host in a URL, lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def visible_text(page: Column) -> Column:
    """The text of an HTML page, one line for each block. Every step takes time in proportion to the page."""
    text = F.regexp_replace(F.regexp_replace(page, UNSEEN, ""), INLINE, "")
    text = F.regexp_replace(F.regexp_replace(text, TAG, BREAK), rf"(?<!\s)\s*+{BREAK}[\s{BREAK}]*+", "\n")
    return F.btrim(F.translate(decode_entities(text), "\u00a0", " "), F.lit(" \t\n\v\f\r"))


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    """The lines of a text that are not blank."""
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")


def boilerplate_lines(docs: DataFrame, host: Column, text: str = "text",
                      ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """site and ``lines``, the hashes of its boilerplate lines; sites without any are left out."""
    spark = docs.sparkSession
    path = run_dir(spark, "distinct-pages")
    # Stored, since both lines and pages are counted.
    (docs.select(F.coalesce(host, F.lit("")).alias("site"), F.transform(_lines(F.col(text)), _key).alias("lines"))
     .distinct().write.parquet(path))
    pages = spark.read.parquet(path)
    counts = (pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
              .groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    return (counts.join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host: Column, text: str = "text", ratio: float = RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """All rows and columns, with boilerplate lines taken out of the text.

    Rows without a host count as one site. A null text stays null; a text of
    nothing but boilerplate becomes empty. Rows with the same lines count as one page.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "site-lines")
    # Stored, so that its size is known when the join is planned.
    boilerplate_lines(docs, host, text, ratio, min_pages).write.parquet(path)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(host, F.lit("")).alias("site"))
    old = F.col("row")[text]
    kept = F.filter(F.split(old, "\n"),
                    lambda line: (F.trim(line) == "") | ~F.array_contains("lines", _key(line)))
    return (rows.join(spark.read.parquet(path), "site", "left")
            .select(F.col("row").withField(f"`{text}`", F.when(F.col("lines").isNull(), old)
                                           .otherwise(F.array_join(kept, "\n"))).alias("row"))
            .select("row.*"))


def clean_pages(pages: DataFrame) -> DataFrame:
    """Web pages as text without the lines that their site repeats.

    Columns: page_id, host, text, n_dropped (lines taken out). A page without HTML has a null text.
    """
    spark = pages.sparkSession
    path = run_dir(spark, "page-texts")
    # Lines are counted first and dropped later; stored, the HTML is read only once.
    (pages.select("page_id", host_of(F.col("url")).alias("host"), visible_text(F.col("html")).alias("text"))
     .write.parquet(path))
    texts, size = spark.read.parquet(path), F.size(_lines(F.col("text")))
    return (drop_boilerplate(texts.withColumn("n_lines", size), F.col("host"))
            .select("page_id", "host", "text", F.coalesce(F.col("n_lines") - size, F.lit(0)).alias("n_dropped")))
