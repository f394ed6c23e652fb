"""Jobs that identify and download missing archives."""

import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, isnotnull, isnull, lit, when

from wakeline import storage
from wakeline.frames import expand_rows
from wakeline.operators import catalog
from wakeline.problems import JobFailed, format_error, log_problems
from wakeline.session import Location, checkpoint, qualify_path
from wakeline.sinks.tables import write_table
from wakeline.sources.store import feed_folder, list_store

DEFAULT_CONNECTIONS = 8

_TIMEOUT_SECONDS = 300
_TRANSFER_ERRORS = (OSError, HTTPException, ValueError)
_RETRYABLE_CLIENT_ERRORS = (408, 429)
_URL_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"


def plan_downloads(
    pages: DataFrame,
    listing: DataFrame,
    destination: Location,
    years: tuple[int, int],
    include_held: bool = False,
) -> DataFrame:
    """Write and return the manifest of pending downloads: ``feed_id``, ``target``, ``index_year`` and ``url``.

    Progress is derived from the listing alone, so a manifest rebuilt after an interruption has only what is missing.
    """
    archives = catalog.select_archives(pages, *years)
    return write_table(
        archives if include_held else catalog.find_pending_archives(archives, listing),
        destination,
        "index_year",
    )


def _download(url: str) -> Iterator[bytes]:
    with urlopen(
        quote(url, safe=_URL_SAFE_CHARACTERS), timeout=_TIMEOUT_SECONDS
    ) as response:
        received_bytes = 0
        for chunk in storage.iter_chunks(response):
            received_bytes += len(chunk)
            yield chunk
        expected_bytes = int(response.headers.get("Content-Length", received_bytes))
        if received_bytes != expected_bytes:
            raise OSError(f"got {received_bytes} of {expected_bytes} bytes")


def _transfer_with_retries(
    transfer: Callable[[], object], result_col: str, retries: int, wait_seconds: float
) -> dict:
    """Run a transfer and return its result or error as one row. Retries transient errors with exponential backoff."""
    for attempt in range(retries + 1):
        try:
            return {result_col: [transfer()], "error": [None]}
        except _TRANSFER_ERRORS as error:
            is_permanent = (
                isinstance(error, HTTPError)
                and error.code < 500
                and error.code not in _RETRYABLE_CLIENT_ERRORS
            )
            if is_permanent or attempt == retries:
                return {result_col: [None], "error": [format_error(error)]}
            time.sleep(wait_seconds * 2**attempt)
    raise ValueError("The number of retries cannot be negative")


def fetch_index_pages(
    feeds: DataFrame,
    years: tuple[int, int],
    connections: int = DEFAULT_CONNECTIONS,
    retries: int = 3,
    wait_seconds: float = 1.0,
) -> DataFrame:
    """Fetch the yearly index pages of feeds (``feed_id``, ``base_url``). Each row has ``html`` or an ``error``."""

    def fetch_page(page: dict) -> Iterator[dict]:
        url = f"{page['base_url']}{page['index_year']}/index.html"
        yield _transfer_with_retries(
            lambda: b"".join(_download(url)).decode(errors="replace"),
            "html",
            retries,
            wait_seconds,
        )

    index_year = explode(lit(list(range(years[0], years[1] + 1))).cast("array<int>"))
    requests_df = feeds.select("feed_id", "base_url", index_year.alias("index_year"))
    requests_df = requests_df.withColumn(
        "page_id", col("feed_id") * 10_000 + col("index_year")
    )
    pages = checkpoint(
        expand_rows(
            requests_df.repartition(connections, "page_id"),
            fetch_page,
            "html string, error string",
        )
    )
    log_problems(
        pages.where(col("error").isNotNull()).select("base_url", "index_year", "error"),
        "Index page not fetched",
    )
    return pages


def fetch_archives(
    pages: DataFrame,
    store: Location,
    years: tuple[int, int],
    include_held: bool = False,
    connections: int = DEFAULT_CONNECTIONS,
    retries: int = 3,
    wait_seconds: float = 1.0,
    external_listing: DataFrame | None = None,
) -> DataFrame:
    """Fetch the published archives that are in neither the store nor ``external_listing``.

    At most ``connections`` transfers run concurrently. A file is renamed to its final path only once complete, so
    partial downloads never count as existing archives and the next run fetches only the remainder. Returns a row per
    attempted archive with its ``status``, 'fetched' or 'failed', and raises :class:`JobFailed` at the end if any failed.
    """
    spark = pages.sparkSession
    root = qualify_path(spark, store)
    storage.make_folder(root)
    pending = catalog.select_archives(pages, *years)
    if not include_held:
        # The organize step moves archives into month folders, where they still count as downloaded.
        pending = catalog.find_pending_archives(
            pending, list_store(spark, root).withColumn("folder", lit(""))
        )
        if external_listing is not None:
            pending = catalog.find_pending_archives(pending, external_listing)
    pending = pending.withColumn("archive", concat(feed_folder(), "target"))
    report = fetch_files(pending, root, connections, retries, wait_seconds)
    report = report.withColumn(
        "status", when(isnull("error"), "fetched").otherwise("failed")
    )
    if not report.where(isnotnull("error")).isEmpty():
        raise JobFailed("Some archives could not be fetched", report)
    return report


def fetch_files(
    pending: DataFrame, root: str, connections: int, retries: int, wait_seconds: float
) -> DataFrame:
    """Fetch each ``url`` to its ``archive`` path under a fully qualified root. Adds ``size_bytes`` or an ``error``."""

    def fetch_file(archive: dict) -> Iterator[dict]:
        path = f"{root}/{archive['archive']}"
        url = archive["url"]
        yield _transfer_with_retries(
            lambda: storage.write_file(path, _download(url), staging_dir),
            "size_bytes",
            retries,
            wait_seconds,
        )

    with storage.ManagedFolder(root, "_draft") as staging_dir:
        repartitioned_df = pending.repartition(connections, "archive")
        report = checkpoint(
            expand_rows(repartitioned_df, fetch_file, "size_bytes bigint, error string")
        )
    log_problems(report.select("url", "error").dropna(), "Not fetched")
    return report
