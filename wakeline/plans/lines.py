"""Dry runs of the bounding box filter and deduplication on the ``csv_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.text import WHITE_SPACE
from wakeline.jobs.filter import preview_filter
from wakeline.operators import reports
from wakeline.operators.dedupe import distinct_lines, summarise_line_counts
from wakeline.operators.months import month_grid
from wakeline.plans.common import IN_STUDY_BOX_SQL, STUDY_BOX
from wakeline.sources.csv_files import (
    LINEAGE_COLUMNS,
    extract_folder_month,
    scan_line_table,
)
from wakeline.sources.tables import read_table

_LINES_SQL = """
    SELECT *, line_no > min(line_no) OVER file AS is_data, arg_min(line_text, line_no) OVER file AS header
    FROM csv_lines WHERE source_file LIKE '%.csv' WINDOW file AS (PARTITION BY source_file)
"""


def filter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the study box filter's file and kept row counts per month of 2023-2024 and in total, flagging missing months."""
    lines = read_table(spark, data_dir, "csv_lines")
    available_months = (
        lines.select("source_file")
        .distinct()
        .select(extract_folder_month(col("source_file")).alias("yyyymm"))
    )
    return reports.build_filter_rollup(
        preview_filter(scan_line_table(lines), STUDY_BOX),
        month_grid(2023, 2024),
        available_months,
    )


FILTER_ROLLUP_SQL = f"""
    WITH located AS (
        SELECT source_file, is_data, string_split(header, ',') AS names,
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
            array_to_string(fields, ',') = line_text AND len(fields) <= len(names) AS is_record,
            try_cast(trim(fields[list_position(names, 'LON')], '"{WHITE_SPACE}') AS DOUBLE) AS lon,
            try_cast(trim(fields[list_position(names, 'LAT')], '"{WHITE_SPACE}') AS DOUBLE) AS lat
        FROM ({_LINES_SQL})
    ), files AS (
        SELECT source_file, count(*) FILTER (is_data AND is_record AND {IN_STUDY_BOX_SQL}) AS kept
        FROM located GROUP BY ALL
    ), months AS (
        SELECT yyyymm, NOT EXISTS (FROM csv_lines WHERE source_file ^@ (yyyymm || '/')) AS is_missing,
            count(kept) AS n_files, count(*) FILTER (kept > 0) AS n_outputs, coalesce(sum(kept), 0)::BIGINT AS rows_kept
        FROM (SELECT n::VARCHAR AS yyyymm FROM range(202301, 202413) numbers(n) WHERE n % 100 BETWEEN 1 AND 12)
        LEFT JOIN files ON files.source_file ^@ (yyyymm || '/') GROUP BY yyyymm
    )
    FROM months UNION ALL
    SELECT 'total', false, sum(n_files)::BIGINT, sum(n_outputs)::BIGINT, sum(rows_kept)::BIGINT FROM months
"""


def dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that deduplication would read, write and remove, per file and in total."""
    scan = scan_line_table(read_table(spark, data_dir, "csv_lines"))
    deduplicated = distinct_lines(
        scan.lines.select(*LINEAGE_COLUMNS, "line_text"), ["source_file"], ["line_no"]
    )
    return reports.with_total_row(
        summarise_line_counts(deduplicated, scan.files.select("source_file")),
        "source_file",
    )


DEDUPE_REPORT_SQL = f"""
    SELECT coalesce(source_file, 'total') AS source_file, count(*) FILTER (is_data) AS rows_read,
        count(DISTINCT (source_file, stripped)) FILTER (is_data AND stripped <> '') AS rows_written,
        rows_read - rows_written AS duplicates_removed
    FROM (SELECT *, trim(line_text, '{WHITE_SPACE}') AS stripped FROM ({_LINES_SQL})) lines
    GROUP BY ROLLUP (lines.source_file)
"""
