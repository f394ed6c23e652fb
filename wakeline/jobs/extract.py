"""Jobs that validate archives and extract them into a mirrored directory tree."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    lead,
    lit,
    nullif,
    split,
    when,
)

from wakeline import storage
from wakeline.frames import for_each_row, repartition_for_tasks
from wakeline.functions.names import has_suffix
from wakeline.operators.months import MonthRange, is_month
from wakeline.operators.reports import build_archive_report
from wakeline.problems import JobFailed, log
from wakeline.session import Location, qualify_path
from wakeline.sinks.tables import write_table
from wakeline.sources.archives import (
    damaged,
    find_archives,
    inspect_archives,
    visit_members,
)
from wakeline.sources.unpacking import ArchiveMember


def check_archives(archives: DataFrame, refetch_path: Location) -> DataFrame:
    """Validate the archives in month folders, write the corrupt ones with their errors, and return monthly totals."""
    contents = inspect_archives(
        archives.where(is_month(col("folder")) & has_suffix(col("file_name")))
    )
    write_table(
        damaged(contents).select(*archives.drop("payload").columns, "error"),
        refetch_path,
        "folder",
    )
    return build_archive_report(contents)


def extract_archives(
    spark: SparkSession,
    source: Location,
    destination: Location,
    first_month: str | None = None,
    last_month: str | None = None,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Extract the valid archives in a month range to ``<month>/<archive name>.d/<member>`` under the destination.

    Feed folders are nested inside month folders, so downstream stages find all of a month's data in one place. Returns
    a row per member with ``status`` 'extracted', and a row with 'failed' and ``member_no`` 0 per corrupt archive. If
    any are corrupt, :class:`JobFailed` is raised after all the others are extracted. Each archive is extracted once,
    into staging files that are moved to their final paths only if the entire archive is valid.
    """
    months = MonthRange(first_month, last_month)
    root = qualify_path(spark, destination)
    archives = find_archives(spark, source, catalog).where(months.holds("folder"))

    def stage_member(member: ArchiveMember) -> tuple[int, str, str]:
        path = f"{staging_dir}/{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        with storage.new_file(path) as stream:
            for chunk in member.unpack():
                digest.update(chunk)
                stream.write(chunk)
            return stream.tell(), digest.hexdigest(), path

    def commit_member(member: dict) -> None:
        target = f"{root}/{member['output']}"
        if target.endswith("/"):
            storage.make_folder(target)
        elif storage.exists(member["draft"]) or not storage.exists(target):
            storage.move(member["draft"], target)

    is_member = col("member_no") > 0
    has_failed = col("error").isNotNull()
    with storage.ManagedFolder(root, "_draft") as staging_dir:
        contents = visit_members(
            archives, stage_member, "size_bytes bigint, sha256 string, draft string"
        )
        for_each_row(
            repartition_for_tasks(
                _with_output_names(contents.where(is_member)), "output"
            ),
            commit_member,
        )
    n_members, n_failed = contents.agg(
        count_if(is_member), count_if(has_failed)
    ).first()
    log.info("Extracted %d members", n_members)

    report = contents.where(has_failed | is_member).select(
        "archive",
        "archive_id",
        "member_no",
        col("folder").alias("yyyymm"),
        "member",
        when(has_failed, "failed").otherwise("extracted").alias("status"),
        "size_bytes",
        "sha256",
        "error",
    )
    if n_failed:
        raise JobFailed(f"{n_failed} archives are damaged", report)
    return report


def _with_output_names(members: DataFrame) -> DataFrame:
    """Assign each member a unique output path, sanitized to prevent path traversal out of its archive's folder.

    A file whose name collides with another file or folder in the same archive goes into a numbered folder.
    """
    path_parts = F.filter(
        split("member", r"[/\\]"), lambda part: ~part.isin("", ".", "..")
    )
    is_folder = col("member").endswith("/") & (col("size_bytes") == 0)
    sanitized_df = members.withColumn(
        "name", coalesce(nullif(array_join(path_parts, "/"), lit("")), lit("unnamed"))
    )
    folder_path = concat("name", lit("/"))
    next_path = lead(folder_path).over(
        Window.partitionBy("archive").orderBy(folder_path, is_folder, desc("member_no"))
    )
    collision_suffix = when(
        ~is_folder & next_path.startswith(folder_path), concat(lit("."), "member_no")
    )
    member_path = when(is_folder, folder_path).otherwise(col("name"))
    output_path = concat_ws(
        "",
        "folder",
        lit("/"),
        "tree",
        "file_name",
        collision_suffix,
        lit(".d/"),
        member_path,
    )
    return sanitized_df.select("draft", output_path.alias("output"))
