"""Edge-case tests comparing column expressions with pure Python references. All corrupted input is synthetic."""

import math
import random
import struct
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, transform, unix_seconds

from tests.naive import files
from tests.naive import tracks as naive
from tests.support import assert_same_rows, timestamp_at, collect_column, collect_rows
from wakeline.frames import create_local_df
from wakeline.functions import geometry, names, text, times
from wakeline.operators.catalog import extract_links
from wakeline.operators.legacy import flatten_points


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, enumerate(values), f"number int, value {data_type}")
    return [
        row["result"]
        for row in collect_rows(
            df.withColumn("result", function(col("value"))).orderBy("number")
        )
    ]


def make_random_strings(alphabet, max_length, count=3000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_split_fields_matches_reference(spark):
    lines = make_random_strings(['"', '"', ",", ",", "a", " ", "\\", "é"], 9) + [
        '"' + 'long, ""name"" ' * 5000 + '",x'
    ]
    fields = apply_column_function(
        spark, lambda line: transform(text.split_fields(line), text.unquote), lines
    )
    assert fields == list(map(files.split, lines))


def test_join_fields_round_trips(spark):
    values = make_random_strings('",a \\', 6, count=300)
    lines = apply_column_function(
        spark,
        lambda value: text.join_fields([text.quote(value), lit(None), lit(7)]),
        values,
    )
    assert list(map(files.split, lines)) == [[value, "", "7"] for value in values]


def test_number_parsing_matches_reference(spark):
    edge_cases = [
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "9" * 400,
        "１２",
        "1_0",
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "7",
    ]
    values = edge_cases + make_random_strings(
        ["1", "07", ".", "-", "+", "e", " ", "\u00a0", "\x1f"], 5
    )
    assert apply_column_function(spark, text.to_number, values) == list(
        map(files.number, values)
    )
    assert apply_column_function(spark, text.to_whole_number, values) == list(
        map(files.whole_number, values)
    )


def test_timestamp_parsing_matches_reference(spark):
    date_parts = [
        "2024-02-29",
        "2023-02-29",
        "2023-1-5",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "23-01-01",
        "2023-13-01",
    ]
    time_parts = [
        "T1:2:3",
        " 23:59:59",
        "T24:00:00",
        "T00:60:00",
        "T00:00:60",
        "T00:00",
        "T00:00:00.5",
        "T00:00:00Z",
        "",
    ]
    values = [
        date_part + time_part for date_part in date_parts for time_part in time_parts
    ] + [" 2023-01-01T00:00:00", "2023-01-01  0:00:00"]
    epoch_seconds = apply_column_function(
        spark, lambda value: unix_seconds(text.to_time(value)), values
    )
    assert epoch_seconds == [
        parsed and parsed.timestamp() for parsed in map(files.time, values)
    ]


def test_strip_and_is_blank_handle_unicode_whitespace(spark):
    values = [
        f"{character}{middle}{character}"
        for character in map(chr, range(0x3100))
        for middle in ("", "a b")
    ]
    assert apply_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert apply_column_function(spark, text.is_blank, values) == [
        not value.strip() for value in values
    ]


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    around_midnight = [timestamp_at(7199), timestamp_at(7200)]
    assert apply_column_function(
        spark, times.utc_month, around_midnight, "timestamp"
    ) == ["202301", "202302"]
    assert apply_column_function(
        spark, times.utc_day, around_midnight, "timestamp"
    ) == [date(2023, 1, 31), date(2023, 2, 1)]
    assert apply_column_function(
        spark, times.time_text, around_midnight[:1], "timestamp"
    ) == ["2023-01-31T23:59:59"]


def test_great_circle_distance(spark):
    points = [
        {"lon": lon, "lat": lat}
        for lon, lat in [(179.9, 10.0), (-179.9, 10.0), (-0.1, -10.0), (33.0, 90.0)]
    ]
    pairs = [[a, b] for a in points for b in points]
    data_type = "array<struct<lon: double, lat: double>>"
    distances = apply_column_function(
        spark, lambda pair: geometry.great_circle_km(pair[0], pair[1]), pairs, data_type
    )
    assert distances == pytest.approx([naive.great_circle_km(*pair) for pair in pairs])


def test_extracts_month_from_archive_name(spark):
    expected_months = {
        "2026_ais_2025-03-09.csv.zst": "202503",
        "2021_AIS_2021_11_02.zip": "202111",
        "2012_Zone7_2012_13.zip": "201213",
        "2011_Zone119_2011_05.gdb.zip": "201105",
        "AIS_2021_11_02.zip": None,
        "2021_ais_2021_11_02.zip": None,
        "2021_AIS_2021_11_02.zip\n": None,
        "２021_AIS_2021_11_02.zip": None,
    }
    assert apply_column_function(spark, names.archive_month, expected_months) == list(
        expected_months.values()
    )


def test_extracts_links_from_irregular_html(spark):
    html = """
        <A title="a > b" HREF='one.zip'>1</A> <a href=two.csv.zst>2</a> <a data-href="no.zip" href = "a&amp;b/c.zip">
        <!-- <a href="comment.zip"> --> <script>write('<a href="script.zip">')</script> <area href="area.zip">
        <img alt='<a href="attribute.zip">'> <a name="top"> <a href="LOUD.ZIP"> <a href="padded.zip ">
        <a href="get?a=1&copy=2&#46;zip"> <a href="one.zip">
    """
    links_df = extract_links(create_local_df(spark, [(html,), (None,)], "html string"))
    hrefs = [row["href"] for row in collect_rows(links_df.orderBy("anchor_no"))]
    assert hrefs == [
        "one.zip",
        "two.csv.zst",
        "a&b/c.zip",
        "get?a=1&copy=2.zip",
        "one.zip",
    ]
    assert collect_column(
        extract_links(create_local_df(spark, [(html,)], "html string"), [".zst"]),
        "href",
    ) == ["two.csv.zst"]


def test_decodes_wkb_points(spark):
    coordinates = [0.0, -70.123456789, 5e-324, 1.7e308, -math.inf, math.nan]
    shapes = [
        struct.pack(f"{byte_order}BIdd", byte_order_flag, geometry_type, x, y)
        + bytes(extra_bytes)
        for byte_order_flag, byte_order in ((0, ">"), (1, "<"), (2, "<"))
        for geometry_type, extra_bytes in ((1, 0), (1001, 8), (1, 8), (2, 0))
        for x, y in zip(coordinates, [41.5, *coordinates])
    ]
    shapes += [None, b"", shapes[0][:-1]]
    flattened_df = flatten_points(
        create_local_df(spark, enumerate(shapes), "number int, shape binary")
    )
    assert_same_rows(
        flattened_df,
        [
            {"number": number} | files.decode_point(shape)
            for number, shape in enumerate(shapes)
        ],
    )
