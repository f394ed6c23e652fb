"""Discover, route and reconcile archives using index pages and directory listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    substring_index,
    when,
)

from wakeline.frames import with_columns_no_pushdown
from wakeline.functions.links import (
    extract_anchor_attributes,
    decode_entities,
    extract_raw_href,
)
from wakeline.functions.names import (
    ARCHIVE_SUFFIXES,
    parse_archive_date,
    archive_month,
    has_suffix,
)

ROUTED_SUFFIXES = (".zip", ".zst")


def extract_links(
    pages: DataFrame, suffixes: Sequence[str] = ARCHIVE_SUFFIXES
) -> DataFrame:
    """Return one row per link whose ``href`` has one of the suffixes. ``anchor_no`` follows document order."""
    anchors = pages.select(
        "*",
        posexplode(extract_anchor_attributes(col("html"))).alias("anchor_no", "href"),
    ).drop("html")
    anchors = with_columns_no_pushdown(anchors, href=extract_raw_href(col("href")))
    return with_columns_no_pushdown(anchors, href=decode_entities(col("href"))).where(
        has_suffix(col("href"), suffixes)
    )


def extract_archive_links(pages: DataFrame) -> DataFrame:
    """Return archive links with their ``url`` and ``target``, the download file name prefixed with the page's year."""
    year = col("index_year").cast("string")
    return extract_links(pages).withColumns(
        {
            "url": concat("base_url", year, lit("/"), "href"),
            "target": concat(year, lit("_"), substring_index("href", "/", -1)),
        }
    )


def number_archive_links(pages: DataFrame) -> DataFrame:
    """Number the archive links within each page, including duplicates."""
    link_no = row_number().over(Window.partitionBy("page_id").orderBy("anchor_no"))
    return extract_archive_links(pages).select(
        "page_id", link_no.alias("link_no"), "feed_id", "href", "url", "target"
    )


def select_archives(pages: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the archives in the year range, deduplicated by feed and download file name, keeping the first link."""
    links = extract_archive_links(
        pages.where(col("index_year").between(first_year, last_year))
    )
    first_url = min_by("url", struct("page_id", "anchor_no"))
    return links.groupBy("feed_id", "target", "index_year").agg(first_url.alias("url"))


def find_pending_archives(requested: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the requested archives that have no non-empty copy at the top level of their feed's download directory."""
    downloaded = listing.where((col("folder") == "") & (col("size_bytes") > 0))
    downloaded = downloaded.select(
        "feed_id", col("file_name").alias("target")
    ).distinct()
    return requested.join(downloaded, downloaded.columns, "left_anti")


def route_archives(listing: DataFrame) -> DataFrame:
    """Assign each top-level archive a ``yyyymm`` and ``destination``, or ``status`` 'unmatched' if it has no month."""
    name, month = col("file_name"), col("yyyymm")
    candidates = listing.where(
        (col("folder") == "") & has_suffix(name, ROUTED_SUFFIXES)
    )
    return candidates.withColumn("yyyymm", archive_month(name)).withColumns(
        {
            "status": when(month.isNull(), "unmatched").otherwise("routed"),
            "destination": concat(month, lit("/"), name),
        }
    )


def reconcile_archives(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Return a status per feed and file name: 'held', 'empty', 'missing' or 'unlisted' (never published)."""
    published = extract_archive_links(pages).select(
        "feed_id", col("target").alias("file_name"), lit(True).alias("is_link")
    )
    copies = listing.select(
        "feed_id", "file_name", lit(False).alias("is_link"), "size_bytes"
    )
    n_copies = count_if(~col("is_link"))
    max_size = F.max("size_bytes")
    status = (
        when(~bool_or("is_link"), "unlisted")
        .when(n_copies == 0, "missing")
        .when(max_size > 0, "held")
        .otherwise("empty")
    )
    return (
        published.unionByName(copies, allowMissingColumns=True)
        .groupBy("feed_id", "file_name")
        .agg(
            status.alias("status"),
            n_copies.alias("n_copies"),
            max_size.alias("max_size_bytes"),
        )
    )


def find_coverage_gaps(listing: DataFrame) -> DataFrame:
    """Return each feed's date ranges without a non-empty daily archive, between its first and last covered day."""
    downloaded = with_columns_no_pushdown(
        listing.where(col("size_bytes") > 0), day=parse_archive_date(col("file_name"))
    )
    days = downloaded.select("feed_id", "day").where(col("day").isNotNull()).distinct()
    # Window partitions stay small, since each has at most one row per calendar day.
    previous_day = lag("day").over(Window.partitionBy("feed_id").orderBy("day"))
    return days.select(
        "feed_id",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", previous_day) - 1).alias("n_days"),
    ).where(col("n_days") > 0)
