"""Line dedup by how common a line is on its site.

A line on many pages of one site is a menu, a notice or a footer; the same line on many sites may
be a quotation. So pages are grouped by host, the pages that hold a line are divided by all pages
of the host, and lines above a ratio are dropped. Copies of one page count as one page: they show
that the page was copied, not that its lines are boilerplate. Where near copies are merged
afterwards, they can count as one page too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.llm import common

#: A line on more than this share of a site's pages is boilerplate...
RATIO = 0.05
#: ...if so many pages hold it at least: on a site of few pages, every line has a large share.
LEAST_PAGES = 5
#: A page whose own text is both shorter than this and less than this share of it is a copy.
OWN_CHARS, OWN_SHARE = 100, 1 / 9
#: A line that starts or ends with as many words of a common line is an edited form of it.
EDGE_WORDS = 4


def _digest(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _edges(line: Column) -> list[Column]:
    return [F.xxhash64(F.substring_index(F.trim(line), " ", n)) for n in (EDGE_WORDS, -EDGE_WORDS)]


def _counted_once(pages: DataFrame, often: DataFrame) -> DataFrame:
    """(site, line, pages): the counts of common lines, and of all pages as the null line, with
    copies counted as one page. ``often`` has the common lines (site, line, start, stop).

    A page is known by the longest line of its own, one that is neither common nor an edited form
    of a common line. Pages with next to nothing of their own are copies, and count as one page.
    """
    common_lines = often.groupBy("site").agg(*[F.collect_set(c).alias(f"{c}s") for c in ("line", "start", "stop")])
    common_lines = workspace.stored(common_lines, "boilerplate")  # short, and now known to be
    held = pages.join(common_lines.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))

    def own(line: Column) -> Column:
        start, stop = _edges(line)
        return ~(F.array_contains("lines", _digest(line)) | F.array_contains("starts", start) | F.array_contains("stops", stop))

    held = held.select("site", "lines", "text", F.filter(F.split("text", "\n"), own).alias("own"))
    length = F.length(F.array_join("own", ""))
    longest = F.array_max(F.transform("own", lambda line: F.struct(F.length(line), _digest(line).alias("digest"))))["digest"]
    page = F.when((length >= OWN_CHARS) | (length >= OWN_SHARE * F.length("text")), longest)
    shared = F.array_intersect(F.transform(F.split("text", "\n"), _digest), "lines")
    lines = F.concat(F.array(F.lit(None).cast("long")), F.coalesce(shared, F.array()))
    held = held.select("site", F.coalesce(page, F.lit(0)).alias("page"), F.explode(lines).alias("line"))
    return held.groupBy("site", "line").agg(F.count_distinct("page").alias("pages"))


def boilerplate_lines(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, digests): the lines to drop on each site, from pages with ``site`` and ``text``.

    A page counts a line once, and pages of equal text count as one. Blank lines are never
    boilerplate. A site has at most (mean lines per page / ratio) such lines however many pages it
    has, so a list of them stays short. Only digests are shuffled.
    """
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _digest))
    # The null line stands for the page itself, so that one aggregation counts pages and lines.
    lines = F.concat(F.array(F.lit(None).cast("long")), F.coalesce(F.array_remove(lines, _digest(F.lit(""))), F.array()))
    held = pages.select("site", F.xxhash64("text").alias("page"), F.explode(lines).alias("line")).distinct()
    counts = workspace.stored(held.groupBy("site", "line").agg(F.count("*").alias("pages")).filter(F.col("pages") >= least_pages), "boilerplate")
    totals = counts.filter("line is null").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    often = counts.filter("line is not null").join(totals, F.col("site").eqNullSafe(F.col("of"))).filter(F.col("pages") > ratio * F.col("total"))
    return often.groupBy("site").agg(F.collect_list("line").alias("digests"))


def boilerplate_among_near_copies(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The same where near copies count as one page. Pages whose own text is short beside the lines
    that they share are taken for near copies, so what they share stays, for a later step to merge.

    A page counts a line once. Blank lines are never boilerplate. A site has at most (mean lines per page / ratio) such lines however many pages it
    has, so a list of them stays short. Counts are summed on each task before they are shuffled,
    by site and line.
    """
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.trim(line)))
    # The null line stands for the page itself, so that one aggregation counts pages and lines.
    rows = pages.select("site", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(lines, F.array()))).alias("text"))
    start, stop = _edges(F.col("text"))
    rows = rows.filter("text is null or text != ''").select("site", F.when(F.col("text").isNotNull(), _digest(F.col("text"))).alias("line"), start.alias("start"), stop.alias("stop"))
    counts = rows.groupBy("site", "line").agg(F.count("*").alias("pages"), F.min("start").alias("start"), F.min("stop").alias("stop"))
    often = workspace.stored(counts.filter(F.col("pages") >= least_pages), "boilerplate")
    # A site's own count, beside those of its lines that could be boilerplate.
    totals = often.filter("line is null").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    often = often.filter("line is not null")
    same_site = F.col("site").eqNullSafe(F.col("of"))
    # Without copies a site is smaller, so lines of a lower share can be boilerplate. Those of half
    # the ratio are looked at, and more where the site turns out to be smaller than half.
    while True:
        looked_at = often.join(totals, same_site).filter(F.col("pages") > ratio / 2 * F.col("total")).drop("of", "total")
        once = workspace.stored(_counted_once(pages, looked_at), "boilerplate")
        sizes = once.filter("line is null").select(F.col("site").alias("now_of"), F.col("pages").alias("now"))
        now = totals.join(sizes, F.col("of").eqNullSafe(F.col("now_of")), "left").select("of", "total", F.coalesce("now", "total").alias("now"))
        now = workspace.stored(now, "boilerplate")
        totals = now.select("of", F.least("now", "total").alias("total"))
        missed = often.join(now, same_site).filter((F.col("pages") > ratio * F.col("now")) & (F.col("pages") <= ratio / 2 * F.col("total")))
        if missed.isEmpty():
            break
    return (
        once.filter("line is not null")
        .join(totals, same_site)
        .filter((F.col("pages") >= least_pages) & (F.col("pages") > ratio * F.col("total")))
        .groupBy("site")
        .agg(F.collect_list("line").alias("digests"))
    )


def drop_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES, near_copies: bool = False) -> DataFrame:
    """Remove boilerplate lines from ``text`` of rows (row, site, text).

    Adds ``dropped``, the number of removed lines. Rows of a null site form a site of their own. A
    null text stays null; a text whose lines all go becomes empty. Repeated rows count as one page
    and stay repeated. With ``near_copies``, those of a page count as one page as well.
    """
    find = boilerplate_among_near_copies if near_copies else boilerplate_lines
    # Stored, so that Spark knows how short the lists are and moves them instead of the texts.
    found = workspace.stored(find(pages, ratio, least_pages), "boilerplate")
    listed = found.select(F.col("site").alias("of"), "digests")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("digests", _digest(line)))
    return (
        pages.join(listed, F.col("site").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", F.when(F.col("digests").isNotNull(), kept))
        .select(
            "row",
            "site",
            F.coalesce(F.array_join("kept", "\n"), F.col("text")).alias("text"),
            F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("dropped"),
        )
    )


def html_lines(html: Column) -> Column:
    """The visible text of a web page, a line for each block of it."""
    text = F.regexp_replace(html, r"(?is)<(script|style|title)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|nav|article|header|footer|section|table|tr|td|body|html|head)\b[^>]*>", "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(text, "<[^>]*>", ""), r"\s*\n\s*", "\n"))


def page_main_lines(pages: DataFrame) -> DataFrame:
    """(page_id, host, text, dropped): web pages' text without the boilerplate of their host. A
    page whose address has no host belongs to the null host."""
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    lines = pages.select(F.struct("page_id").alias("row"), host.alias("site"), html_lines(F.col("html")).alias("text"))
    lines = workspace.stored(lines, "page_lines")  # finding a page's lines costs more than reading them
    return drop_boilerplate(lines).select("row.page_id", F.col("site").alias("host"), "text", "dropped")


def page_main_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_main_lines(spark.read.parquet(tables.path(data_dir, "pages")))


def documents_without_boilerplate(docs: DataFrame) -> DataFrame:
    """Documents without the lines that are boilerplate of their source; ``n_chars`` follows the
    text. Near copies of a document count as one, so that much copied documents keep their text."""
    rows = common.packed(docs, site=docs["source"], text=docs["text"])
    out = drop_boilerplate(rows, near_copies=True)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])
