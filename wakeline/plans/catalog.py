"""Queries on published archives, download status and archive integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wakeline.jobs import download, extract, organize
from wakeline.operators import catalog
from wakeline.session import new_temp_path
from wakeline.sources.tables import read_table

_LINKS_SQL = r"""
    WITH anchors AS (
        SELECT * EXCLUDE (html), regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
            '(?is)<a(?:\s+[\w-]+\s*=\s*"[^"]*")*?\s+href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS hrefs
        FROM index_pages
    ), links AS (
        SELECT * EXCLUDE (hrefs), generate_subscripts(hrefs, 1) AS anchor_no,
            replace(replace(trim(unnest(hrefs), '"'''), '&#47;', '/'), '&amp;', '&') AS href
        FROM anchors
    )
    SELECT *, base_url || index_year || '/' || href AS url, index_year || '_' || split_part(href, '/', -1) AS target
    FROM links WHERE href LIKE '%.zip' OR href LIKE '%.csv.zst'
"""


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive link on the index pages with its URL and target file name, for a full re-download."""
    return catalog.number_archive_links(read_table(spark, data_dir, "index_pages"))


ARCHIVE_MANIFEST_SQL = f"""
    SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY anchor_no)::INT AS link_no,
        feed_id, href, url, target
    FROM ({_LINKS_SQL})
"""


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives from 2013 to 2025 that are not yet downloaded, so that an interrupted download can resume."""
    pages, listing = (
        read_table(spark, data_dir, name)
        for name in ("index_pages", "download_listing")
    )
    return download.plan_downloads(
        pages, listing, new_temp_path(spark, "manifest"), years=(2013, 2025)
    )


PLAN_DOWNLOADS_SQL = f"""
    SELECT feed_id, target, index_year, url FROM ({_LINKS_SQL}) link
    WHERE index_year BETWEEN 2013 AND 2025 AND NOT EXISTS (
        FROM download_listing WHERE feed_id = link.feed_id AND file_name = target AND folder = '' AND size_bytes > 0)
    QUALIFY row_number() OVER (PARTITION BY feed_id, target ORDER BY page_id, anchor_no) = 1
"""


def organize_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each downloaded archive to its month folder, flagging file names that match no known pattern."""
    routes = organize.plan_routes(
        spark, f"{data_dir}/download_listing.parquet", new_temp_path(spark, "routing")
    )
    return routes.select(
        "entry_id", "feed_id", "file_name", "status", "yyyymm", "destination"
    )


ORGANIZE_ARCHIVES_SQL = r"""
    SELECT entry_id, feed_id, file_name, if(yyyymm IS NULL, 'unmatched', 'routed') AS status, yyyymm,
        yyyymm || '/' || file_name AS destination
    FROM (
        SELECT *, CASE WHEN regexp_full_match(file_name,
                '\d{4}_(ais_\d{4}-\d\d-\d\d\.csv\.zst|AIS_\d{4}_\d\d_\d\d\.zip|Zone\d+_\d{4}_\d\d(\.gdb)?\.zip)')
            THEN regexp_replace(file_name, '^\d+_[^_]+_(\d{4}).(\d\d).*', '\1\2') END AS yyyymm
        FROM download_listing WHERE folder = '' AND (file_name LIKE '%.zip' OR file_name LIKE '%.zst')
    )
"""


def reconcile_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile downloads against the index pages, marking each file ``held``, ``empty``, ``missing`` or ``unlisted``."""
    pages, listing = (
        read_table(spark, data_dir, name)
        for name in ("index_pages", "download_listing")
    )
    return catalog.reconcile_archives(pages, listing)


RECONCILE_DOWNLOADS_SQL = f"""
    SELECT feed_id, file_name,
        CASE WHEN is_published IS NULL THEN 'unlisted' WHEN count(entry_id) = 0 THEN 'missing'
            WHEN max(size_bytes) > 0 THEN 'held' ELSE 'empty' END AS status,
        count(entry_id) AS n_copies, max(size_bytes) AS max_size_bytes
    FROM (SELECT DISTINCT feed_id, target AS file_name, true AS is_published FROM ({_LINKS_SQL}))
    FULL JOIN download_listing USING (feed_id, file_name)
    GROUP BY feed_id, file_name, is_published
"""


def archive_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each feed's downloaded daily archives."""
    return catalog.find_coverage_gaps(read_table(spark, data_dir, "download_listing"))


ARCHIVE_COVERAGE_GAPS_SQL = r"""
    SELECT feed_id, lag(held) OVER (PARTITION BY feed_id ORDER BY held) + 1 AS gap_start, held - 1 AS gap_end,
        (held - gap_start)::INT AS n_days
    FROM (
        SELECT DISTINCT feed_id, try_cast(replace(file_name[10:19], '_', '-') AS DATE) AS held FROM download_listing
        WHERE size_bytes > 0
            AND regexp_full_match(file_name, '\d{4}_(ais_\d{4}-\d\d-\d\d\.csv\.zst|AIS_\d{4}_\d\d_\d\d\.zip)')
    )
    WHERE held IS NOT NULL QUALIFY n_days > 0
"""


def extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all archives before extraction, reporting valid and corrupt archives, members and sizes by month."""
    archives = read_table(spark, data_dir, "archive_files").withColumnRenamed(
        "archive_name", "file_name"
    )
    return extract.check_archives(
        archives.withColumn("packed_bytes", length("payload")),
        new_temp_path(spark, "refetch"),
    )
