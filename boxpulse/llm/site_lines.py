"""Removing the lines that a site repeats on its pages.

Menus, footers and banners stand on most pages of a site, articles on one.  For each host, the pages that hold a line
are divided by the host's pages, and lines above a ratio are dropped from all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.storage import small_side, stored

MOST_OF_SITE = 0.3
# Standard errors between a line's ratio and what it is sure to exceed: 95 of 100 times.
SURENESS = 1.645
# What a browser doesn't show, and the tags after which it starts a new line.
HIDDEN = r"(?is)<(script|style|template|noscript)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main"
          r"|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL; NULL if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def shown_lines(html: Column) -> Column:
    """The lines of text that a page shows, without tags, outer white space and empty lines; none for NULL."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), "<[^>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.array_remove(F.split(text, r"\s*\n\s*"), "")


def surely(n: Column, of: Column) -> Column:
    """The ratio that ``n`` of ``of`` pages speak for: the lower end of the confidence interval (Wilson's)."""
    ratio, doubt = n / of, F.lit(SURENESS ** 2) / of
    return (ratio + doubt / 2 - F.sqrt(doubt * (ratio * (1 - ratio) + doubt / 4))) / (1 + doubt)


def drop_site_lines(pages: DataFrame, most: float = MOST_OF_SITE) -> DataFrame:
    """``(page_id, host, n_lines, n_dropped, text)`` for every row of ``pages(page_id, url, html)``.

    A line goes if its host's pages show that more than ``most`` of them hold it.  A few pages show less than many, and a
    single one nothing.  A page counts once for a line that it repeats, and a repeated row is a page of its own.  Pages
    without a host keep all lines.

    Only hashes of lines are counted and moved.  A host has at most 1 / ``most`` times as many dropped lines as a page
    of it has lines on average, so its list stays small however many pages it has.
    """
    lines = stored(pages.select("page_id", host_of(F.col("url")).alias("host"), shown_lines(F.col("html")).alias("lines"))
                   .withColumn("codes", F.transform("lines", lambda line: F.xxhash64(line))))
    hosted = lines.where("host is not null")
    # The page itself counts as one more line, so one aggregate has both counts.
    counts = hosted.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("codes")))
                           .alias("code")).groupBy("host", "code").agg(F.count("*").alias("n"))
    frequent = counts.where("n > 1")
    totals = frequent.where("code is null").select("host", F.col("n").alias("pages"))
    dropped = stored(frequent.where("code is not null").join(totals, "host").where(surely(F.col("n"), F.col("pages")) > most)
                     .groupBy("host").agg(F.collect_list("code").alias("site_lines")))
    kept = F.filter("lines", lambda line, i: ~F.coalesce(
        F.array_contains("site_lines", F.get("codes", i)), F.lit(False)))
    return lines.join(small_side(dropped, 100_000), "host", "left").withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"))
