"""Distributed file listing, so no single process has to hold every file name in memory."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from wakeline import storage
from wakeline.frames import expand_rows, create_local_df, repartition_for_tasks

_ENTRY_SCHEMA = "name string, is_file boolean, size_bytes bigint, stamp string"


def list_files(
    spark: SparkSession,
    root: str,
    folders: Iterable[str] | None = None,
    recursive: bool = True,
) -> DataFrame:
    """List the files under a qualified path, optionally limited to the given subdirectories.

    The result has ``name``, ``size_bytes``, ``stamp`` and ``path``, and excludes internal working directories. The
    listing is recomputed on every action, so materialize it if you need a stable snapshot.
    """
    if folders is not None:
        entries_df = _expand_folders(
            root,
            create_local_df(
                spark, [(name, False, None, None) for name in folders], _ENTRY_SCHEMA
            ),
            recursive,
        )
    else:
        entries_df = list_top_level_entries(spark, root)
        entries_df = (
            _expand_folders(
                root, repartition_for_tasks(entries_df, "name"), recursive=True
            )
            if recursive
            else entries_df
        )
    return (
        entries_df.where("is_file")
        .drop("is_file")
        .withColumn("path", concat(lit(f"{root}/"), "name"))
    )


def list_top_level_entries(spark: SparkSession, root: str) -> DataFrame:
    """List the files and directories directly under ``root`` as :class:`wakeline.storage.ListingEntry` rows."""
    return _expand_folders(
        root,
        create_local_df(spark, [("", False, None, None)], _ENTRY_SCHEMA),
        recursive=False,
    )


def list_files_under(root: str, entries_df: DataFrame) -> DataFrame:
    """Recursively list the ``name`` of every file at or below the given :func:`list_top_level_entries` rows."""
    return (
        _expand_folders(root, repartition_for_tasks(entries_df, "name"), recursive=True)
        .where("is_file")
        .select("name")
    )


def _expand_folders(root: str, entries_df: DataFrame, recursive: bool) -> DataFrame:
    """Replace each directory row with the entries it contains."""

    def expand_entry(entry: dict) -> Iterator[dict]:
        entries = [storage.ListingEntry(**entry)]
        if not entry["is_file"]:
            prefix = entry["name"] and f"{entry['name']}/"
            children = storage.list_folder(f"{root}/{prefix}", recursive)
            entries = [child._replace(name=prefix + child.name) for child in children]
        if entries := [item for item in entries if not storage.is_internal(item.name)]:
            yield dict(zip(storage.ListingEntry._fields, zip(*entries)))

    return expand_rows(
        entries_df, expand_entry, _ENTRY_SCHEMA, dropped=entries_df.columns
    )
