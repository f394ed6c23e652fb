"""Check that sliced windows match plain windows for any slice boundaries and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    last,
    lead,
    lit,
    pmod,
    repeat,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tests.support import assert_same_rows, get_executed_plan
from wakeline.operators import joins
from wakeline.operators.joins import broadcast_if_small, lookup_join
from wakeline.operators.sequences import Sequences
from wakeline.plans.movement import detect_stops, resample_tracks
from wakeline.plans.simplification import box_simplification_rate
from wakeline.session import materialize
from wakeline.settings import BROADCAST_BYTES, SLICE_ROWS


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a third of the rows have key 0, a sixth have a null key, and many values are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 40)
    value = when(col("id") % 7 < 2, pmod(F.hash("id"), 100))
    time = pmod(F.hash("id", "id"), 50)
    return materialize(
        spark.range(1500).select(
            key.alias("key"), time.alias("time"), "id", value.alias("v")
        )
    )


@pytest.fixture(params=[["key"], []], ids=["by_key", "as_one_group"])
def keys(request):
    return request.param


@pytest.fixture
def sliced(rows, keys, tiny_slices):
    sequences = Sequences.of(rows, keys, ["time", "id"])
    assert sequences.has_long_groups
    return sequences


@pytest.fixture
def plain(keys):
    return Window.partitionBy(*keys).orderBy("time", "id")


def test_lag_lead_first_last_match_plain_window(rows, sliced, plain):
    row = struct("time", "id", "v")
    full_window = plain.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected = {
        "previous": lag(row).over(plain),
        "following": lead(row).over(plain),
        "first": first(row).over(full_window),
        "last": last(row).over(full_window),
    }
    assert_same_rows(
        sliced.with_neighbours("v").with_ends("v").to_frame(),
        rows.withColumns(expected),
    )


def test_running_aggregates_match_plain_window(rows, sliced, plain):
    result = sliced.numbered("n").with_running_sums(total=zeroifnull("v"))
    result = result.with_max_before(most=col("v")).with_nearest(
        {"earlier": col("v")}, {"later": col("v")}
    )
    expected = {
        "n": row_number().over(plain),
        "total": F.sum(zeroifnull("v")).over(plain),
        "most": F.max("v").over(plain.rowsBetween(Window.unboundedPreceding, -1)),
        "earlier": last("v", ignorenulls=True).over(
            plain.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "later": first("v", ignorenulls=True).over(
            plain.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    assert_same_rows(result.to_frame(), rows.withColumns(expected))


def test_lag_skips_slices_emptied_by_filter(rows, sliced, plain):
    predicate = (col("time") < 5) | (col("time") > 45)
    result = sliced.where(predicate).with_neighbours().rows.select("id", "previous")
    assert_same_rows(
        result,
        rows.where(predicate).withColumn(
            "previous", lag(struct("time", "id")).over(plain)
        ),
    )


def test_rows_with_same_key_and_time_are_sliced_evenly(spark, configure):
    configure(SLICE_ROWS.name, 1000)
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 999) AS key", "0 AS time"
    )
    sequences = Sequences.of(skewed_df, ["key"], ["time", "id"])
    assert (
        sequences.rows.groupBy(*sequences.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_slicing_is_deterministic(rows, keys, sliced):
    assert_same_rows(Sequences.of(rows, keys, ["time", "id"]).rows, sliced.rows)


def test_uses_plain_window_without_long_groups(rows):
    plan = get_executed_plan(
        Sequences.of(rows, ["key"], ["time", "id"]).with_neighbours().numbered("n").rows
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "query", [box_simplification_rate, detect_stops, resample_tracks]
)
def test_chained_windows_over_long_groups_scan_source_once(
    spark, data_dir, configure, query
):
    configure(SLICE_ROWS.name, 200)
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(query(spark, data_dir))
    assert "_carried_" in plan and plan.count("ais_positions.parquet") == 1


def test_empty_input(rows):
    assert Sequences.of(rows.limit(0), ["key"], ["id"]).with_neighbours().rows.isEmpty()


def test_lookup_join_salts_hot_keys_when_it_cannot_broadcast(
    spark, rows, tiny_slices, configure
):
    configure(BROADCAST_BYTES.name, 0)
    lookup_df = spark.range(20).select(
        col("id").alias("key"), (col("id") * 2).alias("detail")
    )
    result = lookup_join(rows, lookup_df, ["key"])
    assert "_salt" in get_executed_plan(result)
    assert_same_rows(result, rows.join(lookup_df, "key", "left"))


def test_hot_key_count_is_not_capped(spark):
    fact_df = spark.range(12_000 * 64).withColumn("key", col("id") % 12_000)
    assert joins._find_hot_keys(fact_df, ["key"], rows_per_task=32).count() == 12_000


def test_broadcast_depends_on_measured_size(spark, configure):
    configure(BROADCAST_BYTES.name, 1000)
    small_df, large_df = (
        spark.range(5).withColumn("text", repeat(lit("x"), length))
        for length in (10, 1000)
    )
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
