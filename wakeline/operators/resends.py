"""Upsert redelivered, corrected and late-arriving reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, isnull, max_by, struct, when

from wakeline.operators.tracks import filter_reports
from wakeline.schema import REPORT_KEY


def get_latest_versions(originals_df: DataFrame, resends_df: DataFrame) -> DataFrame:
    """Return one full row per vessel and second: the latest resend, or the first original if there is no resend.

    Resends are ranked by ``sent_at``, then ``resend_id``. ``report_id`` comes from the first original and is null if
    there is none. The result can be passed back in as ``originals_df``, so the upsert is idempotent and independent
    of how resends are ordered or batched.
    """
    versions_df = filter_reports(
        originals_df.unionByName(resends_df, allowMissingColumns=True)
    )
    value_columns = [
        column
        for column in versions_df.columns
        if column not in (*REPORT_KEY, "report_id")
    ]
    precedence = struct("sent_at", "resend_id", bitwise_not("report_id"))
    latest_df = versions_df.groupBy(*REPORT_KEY).agg(
        F.min("report_id").alias("report_id"),
        max_by(struct(*value_columns), precedence).alias("winner"),
    )
    return latest_df.select("report_id", *REPORT_KEY, "winner.*")


def with_upsert_outcome(latest_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column that labels each report as 'kept', 'updated' or 'inserted'."""
    outcome = (
        when(isnull("resend_id"), "kept")
        .when(isnull("report_id"), "inserted")
        .otherwise("updated")
    )
    return latest_df.withColumn("outcome", outcome)
