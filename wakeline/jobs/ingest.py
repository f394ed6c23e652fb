"""Ingest downloaded archives into a position table in one run, decompressing each once with no intermediate files."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from wakeline.jobs.load import DEFAULT_LABEL
from wakeline.jobs.organize import organize_store
from wakeline.operators import records
from wakeline.operators.boxes import Box
from wakeline.operators.dedupe import distinct_lines
from wakeline.operators.months import MonthRange
from wakeline.operators.simplify import Simplifier
from wakeline.operators.tracks import VESSEL_MONTH_KEYS, filter_finite_fixes, tracks_of
from wakeline.problems import log
from wakeline.schema import POSITION_COLUMNS
from wakeline.session import Location, materialize
from wakeline.sinks.tables import Table
from wakeline.sources.archives import LINEAGE_COLUMNS, damaged, find_archives
from wakeline.sources.one_pass import SinglePassScan


@dataclass(frozen=True)
class IngestResult:
    """The positions in the loaded month partitions, the corrupt archives, and the row count after each stage."""

    positions: DataFrame
    damaged: DataFrame
    stage_rows: dict[str, int]


class _MonthReplacement:
    """The month partitions that a run overwrites, and the ``rows`` that replace them."""

    def __init__(
        self,
        positions: DataFrame,
        target: Location,
        months: MonthRange,
        source_label: str,
    ):
        self.rows = positions.select(
            *LINEAGE_COLUMNS,
            "yyyymm",
            lit(source_label).alias("source_label"),
            *POSITION_COLUMNS,
        )
        self.table = Table(positions.sparkSession, target, self.rows.schema, "yyyymm")
        self.months = months
        self.earlier = [
            month for month in self.table.stored_values() if month in months
        ]

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .where(self.months.holds("yyyymm"))
            .select(self.rows.columns)
        )


def archives_to_table(
    spark: SparkSession,
    store: Location,
    target: Location,
    years: tuple[int, int],
    source_label: str = DEFAULT_LABEL,
    catalog: DataFrame | None = None,
) -> IngestResult:
    """Organize a download store, then overwrite the table's month partitions for the given years from its archives."""
    months = MonthRange(f"{years[0]:04d}01", f"{years[1]:04d}12")
    archives = find_archives(spark, store, catalog)
    organized_df = archives.where(col("folder") != "").withColumn(
        "yyyymm", col("folder")
    )
    moved_df = organize_store(spark, store, archives).select(organized_df.columns)
    scan = SinglePassScan(
        organized_df.unionByName(moved_df).where(months.holds("yyyymm")),
        ["archive_id", "yyyymm"],
    )
    replacement = _MonthReplacement(
        records.positions(scan.lines, [*LINEAGE_COLUMNS, "yyyymm"]),
        target,
        months,
        source_label,
    )
    get_failures = cache(lambda: damaged(scan.outcomes()))
    replacement.table.replace_through_draft(
        replacement.rows, replacement.earlier, lambda: get_failures().select("archive")
    )
    return IngestResult(
        replacement.read(), get_failures(), {"load": replacement.read().count()}
    )


def archives_to_simplified_table(
    spark: SparkSession,
    store: Location,
    target: Location,
    months: MonthRange,
    box: Box | None = None,
    dedupe: bool = True,
    simplifier: Simplifier | None = None,
    source_label: str = DEFAULT_LABEL,
    catalog: DataFrame | None = None,
) -> IngestResult:
    """Extract, filter to a bounding box, deduplicate lines per month, simplify tracks per vessel and month, and load.

    Omitting ``box`` or ``simplifier``, or passing ``dedupe=False``, skips that stage. Boxes and simplifiers validate
    their settings on construction, so invalid settings fail before the run starts.
    """
    archives = (
        find_archives(spark, store, catalog)
        .where(months.holds("folder"))
        .withColumn("yyyymm", col("folder"))
    )
    scan = SinglePassScan(archives, ["archive_id", "yyyymm"])
    df = records.positions(
        scan.lines, [*LINEAGE_COLUMNS, "yyyymm", *["line_text"] * dedupe]
    )
    # For positions outside the box, store only the archive column: enough to count them if the archive is valid.
    position_in_box = when(
        box.holds() if box else lit(True), struct(*df.drop("archive").columns)
    ).alias("inside")
    extracted_df, outcomes = scan.store(df.select("archive", position_in_box))
    df = extracted_df.where(isnotnull("inside.line_no")).select("archive", "inside.*")
    stage_counts = {"extract": extracted_df.count()}
    if box is not None:
        stage_counts["filter"] = df.count()
    if dedupe:
        df = materialize(
            distinct_lines(df, ["yyyymm"], LINEAGE_COLUMNS).select(
                *LINEAGE_COLUMNS, "yyyymm", *POSITION_COLUMNS
            )
        )
        stage_counts["dedupe"] = df.count()
    if simplifier is not None:
        df = simplifier.apply(
            tracks_of(
                filter_finite_fixes(df),
                VESSEL_MONTH_KEYS,
                ["base_date_time", *LINEAGE_COLUMNS],
            )
        )

    replacement = _MonthReplacement(df, target, months, source_label)
    replacement.table.replace(replacement.rows, replacement.earlier)
    loaded_df = replacement.read()
    stage_counts |= dict.fromkeys(
        ["load"] if simplifier is None else ["simplify", "load"], loaded_df.count()
    )
    log.info("Rows after each stage: %s", stage_counts)
    return IngestResult(loaded_df, damaged(outcomes), stage_counts)
