"""Removal of lines repeated across many pages of a site, using only built-in expressions.

Line frequency is measured per site: a menu on every page of a small site is removed, while a
sentence with the same count in a large site is kept. Counting shuffles only hashes and deduplicates
identical pages. A site has at most ``1 / max_ratio`` times as many boilerplate lines as its average
page has lines, so they fit in one row, and each page is cleaned without exploding it into rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import WHITE_SPACE, column, unique_column_name, materialise
from shelfcast.llm.skew import lookup_join

# Adverts and licence lines each appear on only a few percent of a site's pages. A much lower
# threshold would also remove paragraphs shared by near duplicates.
MAX_RATIO = 0.01
MIN_PAGES = 3

# Spark map and array lookups are linear scans, so a site's lines are split into hash buckets.
_NUM_BUCKETS = 512


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of a URL without a leading ``www.``, or null if it has none."""
    host = F.regexp_extract(
        F.lower(url), r"^[^/?#]*//(?:[^/?#]*@)?(?:www\.)?(\[.*?]|[^/?#:]*)", 1
    )
    return F.nullif(host, F.lit(""))


def _site_hash(host: Column | str) -> Column:
    return F.xxhash64(column(host) if isinstance(host, str) else host)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _line_bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_BUCKETS))


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    text_column: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``site`` and boilerplate ``line`` hashes, with ``pages`` and ``site_pages`` counts."""
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1.")
    text = column(text_column)
    hashes = F.transform(F.split(text, "\n"), _line_hash)
    distinct_lines = F.array_except(hashes, F.array(_line_hash(F.lit(""))))
    pages = pages.select(_site_hash(host), F.xxhash64(text), distinct_lines)
    pages = materialise(
        pages.toDF("site", "page", "lines").distinct().drop("page"), "page-lines"
    )
    site_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    site_counts = materialise(
        site_counts.filter(F.col("site_pages") >= min_pages), "site-pages"
    )
    line_counts = (
        pages.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    line_stats = lookup_join(
        line_counts, site_counts, "site", "line", entries=site_counts.count()
    )
    return line_stats.filter(F.col("pages") / F.col("site_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_column: str = "dropped_lines",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of the pages of their ``host``.

    ``host`` is a column name or an expression such as :func:`extract_host`. A line must also appear
    on at least ``min_pages`` pages, so that tiny sites don't lose all their content. Lines are
    split on line feeds and compared after trimming whitespace. Blank lines and lines exactly at the
    threshold are kept.

    All rows and columns are returned, with the text cleaned and the number of removed lines in
    ``count_column``, which overwrites any column of that name. A site's identical texts count as
    one page, so duplicates don't turn their own content into boilerplate. Its null texts also count
    as one page and remain null. A page containing only boilerplate becomes empty. Pages without a
    host are grouped as one site. Ids are used only to salt the join for large sites.
    """
    boilerplate = materialise(
        find_boilerplate_lines(pages, host, text_column, max_ratio, min_pages),
        "boilerplate",
    )
    site_col, buckets_col, lines_col, content_col = (
        unique_column_name(pages, f"boilerplate_{name}")
        for name in ("site", "filed", "lines", "kept")
    )
    site_buckets = (
        boilerplate.groupBy("site", _line_bucket(F.col("line")).alias("drawer"))
        .agg(F.collect_list("line").alias("lines"))
        .groupBy("site")
        .agg(F.map_from_entries(F.collect_list(F.struct("drawer", "lines"))))
        .toDF(site_col, buckets_col)
    )

    def is_content(line: Column) -> Column:
        bucket = F.try_element_at(F.col(buckets_col), _line_bucket(_line_hash(line)))
        return ~F.coalesce(F.array_contains(bucket, _line_hash(line)), F.lit(False))

    keyed_pages = pages.withColumn(site_col, _site_hash(host))
    return (
        lookup_join(
            keyed_pages,
            site_buckets,
            site_col,
            column(id_column),
            "left",
            entries=boilerplate.count(),
        )
        .withColumn(lines_col, F.split(column(text_column), "\n"))
        .withColumn(content_col, F.filter(lines_col, is_content))
        .withColumn(text_column, F.array_join(content_col, "\n"))
        .withColumn(
            count_column,
            F.coalesce(F.array_size(lines_col) - F.array_size(content_col), F.lit(0)),
        )
        .drop(site_col, buckets_col, lines_col, content_col)
    )
