"""File listing for a download store.

A store holds archives at its top level or in month folders. With multiple publishers, each feed has its own such tree
under ``feed_id=<number>``; files outside those folders belong to feed 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract, zeroifnull

from wakeline import storage
from wakeline.session import Location, materialize, qualify_path
from wakeline.sources.listing import list_files

_STORE_PATH_PATTERN = r"(?s)\A(feed_id=(-?[0-9]+)/)?(?:(.*)/)?([^/]*)\z"


def feed_folder(feed_id: str = "feed_id") -> Column:
    return concat(lit("feed_id="), feed_id, lit("/"))


def list_store(spark: SparkSession, root: Location) -> DataFrame:
    """Return a snapshot of the files in a store, listing its folders in parallel tasks.

    Columns: ``archive`` (the path relative to the store), its components ``tree`` (the feed's folder), ``feed_id``,
    ``folder`` and ``file_name``, plus ``size_bytes``, ``stamp`` and ``path``.
    """
    root = qualify_path(spark, root)
    storage.require_folder(root)
    files = list_files(spark, root).withColumnRenamed("name", "archive")
    feed_dir, feed_id, folder, file_name = (
        regexp_extract("archive", _STORE_PATH_PATTERN, group) for group in range(1, 5)
    )
    return materialize(files).withColumns(
        {
            "tree": feed_dir,
            "feed_id": zeroifnull(feed_id.try_cast("bigint")),
            "folder": folder,
            "file_name": file_name,
        }
    )
