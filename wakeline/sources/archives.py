"""Validate and read ZIP and Zstandard archives on the executors.

An archive is *valid* if it decompresses completely and passes its checksums. A corrupt archive yields no data rows,
even if its beginning is readable. These readers persist nothing, so they validate each archive in full before reading
its members. Jobs that persist what they read use :mod:`wakeline.sources.one_pass` to decompress only once.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from wakeline.frames import (
    arrow_schema_from_ddl,
    expand_rows,
    get_parallelism,
    repartition_for_tasks,
)
from wakeline.functions.names import ARCHIVE_SUFFIXES, CSV_SUFFIX, has_suffix
from wakeline.operators.records import header_layout
from wakeline.problems import log_problems
from wakeline.session import Location, checkpoint
from wakeline.sources.lines import (
    LINE_BLOCK_SCHEMA,
    build_line_blocks,
    read_first_line,
    explode_line_blocks,
    align_chunks_to_lines,
)
from wakeline.sources.store import list_store
from wakeline.sources.unpacking import (
    CorruptArchiveError,
    ArchiveMember,
    MemberReader,
    list_members,
)

# Columns that identify the source of a line. Sorting by them restores input order.
LINEAGE_COLUMNS = ("archive_id", "archive", "member_no", "line_no")

# Inputs below this size are always parsed by the task that decompresses them, without a shuffle.
_SHARED_MEMBER_BYTES = 16 << 20


def find_archives(
    spark: SparkSession,
    root: Location,
    catalog: DataFrame | None = None,
    suffixes: Sequence[str] = ARCHIVE_SUFFIXES,
) -> DataFrame:
    """List the archives in a store, with ``packed_bytes`` and any catalog metadata.

    ``catalog`` maps each ``archive`` to its ``archive_id``. Without it, IDs are null and input is ordered by path.
    """
    listing_df = list_store(spark, root).withColumnRenamed("size_bytes", "packed_bytes")
    archives_df = listing_df.where(has_suffix(col("file_name"), suffixes))
    if catalog is None:
        return archives_df.withColumn("archive_id", lit(None).cast("bigint"))
    return archives_df.join(catalog, "archive", "left")


def inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Run :func:`visit_members` to get each member's ``size_bytes``, ``window_bytes`` and, for CSVs, ``header``."""
    return visit_members(
        archives_df,
        _inspect_member,
        "size_bytes bigint, window_bytes bigint, header string",
    )


def visit_members(
    archives_df: DataFrame,
    visitor: Callable[[ArchiveMember], tuple],
    visitor_schema: str,
) -> DataFrame:
    """Apply ``visitor`` to every archive member and log a warning for corrupt archives.

    ``archives_df`` needs ``file_name`` and either ``path`` or ``payload``. Every archive yields a row with
    ``member_no`` 0 and an ``error``, which is null if the archive is valid. Valid archives also yield one row per
    member, numbered from 1, with its name in ``member`` and the ``visitor_schema`` columns returned by ``visitor``.
    The visitor must read the entire member.
    """
    added_schema = f"member_no int, member string, error string, {visitor_schema}"
    field_names = arrow_schema_from_ddl(added_schema).names

    def visit_archive(archive: dict) -> Iterator[dict]:
        error, member_rows = None, []
        try:
            member_rows = [
                (member_no, member.name, None, *visitor(member))
                for member_no, member in enumerate(list_members(archive), 1)
            ]
        except CorruptArchiveError as exc:
            error = str(exc)
        yield dict(
            zip(
                field_names,
                zip((0, None, error, *[None] * (len(field_names) - 3)), *member_rows),
            )
        )

    if "path" in archives_df.columns:
        archives_df = repartition_for_tasks(archives_df, "path")
    return log_damaged_archives(
        checkpoint(
            expand_rows(archives_df, visit_archive, added_schema, dropped=["payload"])
        )
    )


def damaged(contents_df: DataFrame) -> DataFrame:
    """Return the rows for corrupt archives."""
    return contents_df.where(col("error").isNotNull())


def log_damaged_archives(contents_df: DataFrame) -> DataFrame:
    log_problems(damaged(contents_df).select("file_name", "error"), "Damaged archive")
    return contents_df


def _inspect_member(member: ArchiveMember) -> tuple[int, int, str | None]:
    size_bytes = 0

    def count_bytes(chunk: bytes) -> bytes:
        nonlocal size_bytes
        size_bytes += len(chunk)
        return chunk

    chunks = map(count_bytes, member.unpack())
    header = read_first_line(chunks) if member.name.endswith(CSV_SUFFIX) else None
    deque(chunks, maxlen=0)
    return size_bytes, member.window_bytes, header


def read_member_lines(contents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read all lines of the CSV members as ``line_no`` and ``line_text``, with ``columns`` from ``contents_df``."""
    return explode_line_blocks(_read_member_bundles(contents_df, columns))


def read_data_lines(contents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`read_member_lines`, but skip headers and prepare the lines for :mod:`wakeline.operators.records`."""
    return bundles_to_data_lines(
        unpack_and_rebalance(
            contents_df,
            "size_bytes",
            lambda df: _read_member_bundles(df, [*columns, "header"]),
        )
    )


def bundles_to_data_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode line blocks into data lines, skipping the header line and replacing ``header`` with its ``layout``."""
    with_layout_df = blocks_df.withColumn("layout", header_layout(col("header"))).drop(
        "header"
    )
    return explode_line_blocks(with_layout_df).where(col("line_no") > 1)


def unpack_and_rebalance(
    compressed_df: DataFrame,
    size: str,
    unpack: Callable[[DataFrame], DataFrame],
    place: str = "first_no",
) -> DataFrame:
    """Apply ``unpack`` to ``compressed_df`` and repartition the output of oversized inputs to reduce skew.

    ``size`` names the column with each input's size in bytes. ``place`` names the repartition key, which must vary
    across the output rows of an input. Compressed streams are not splittable, so one task must decompress each input.
    If an input is too large for one task, its output is spread across all tasks for the much slower parsing step.
    """
    max_bytes, total_bytes = compressed_df.agg(
        zeroifnull(F.max(size)), zeroifnull(F.sum(size))
    ).first()
    skew_threshold = max(
        _SHARED_MEMBER_BYTES,
        2 * total_bytes // get_parallelism(compressed_df.sparkSession),
    )
    if max_bytes <= skew_threshold:
        return unpack(compressed_df)
    is_large = zeroifnull(size) > skew_threshold
    return unpack(compressed_df.where(~is_large)).unionByName(
        repartition_for_tasks(unpack(compressed_df.where(is_large)), place)
    )


def _read_member_bundles(contents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    reader = MemberReader()

    def read_blocks(member: dict) -> Iterator:
        next_line_no = 1
        for content in align_chunks_to_lines(reader.unpack(member)):
            blocks, next_line_no = build_line_blocks(content, next_line_no)
            yield blocks

    helper_cols = [
        name for name in ("path", "file_name", "member_no") if name not in columns
    ]
    members_df = contents_df.where(col("header").isNotNull()).select(
        *columns, *helper_cols
    )
    # Sort within partitions so each task opens an archive only once.
    sorted_df = repartition_for_tasks(
        members_df, "path", "member_no"
    ).sortWithinPartitions("path", "member_no")
    return expand_rows(sorted_df, read_blocks, LINE_BLOCK_SCHEMA, dropped=helper_cols)
