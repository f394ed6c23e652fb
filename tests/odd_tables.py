"""Small synthetic versions of the standard tables, filled with schema-valid edge cases."""

import math
import struct
from datetime import UTC, datetime
from itertools import cycle, product
from pathlib import Path

import pyarrow.parquet as pq
from zstandard import compress

from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_reports,
    make_track,
    make_random_track,
    make_zip,
)
from wakeline.operators.boxes import BOUNDS

_NUMBERS = [None, math.nan, math.inf, -0.0, 41.0, 181.0]
_NAMES = [None, "", " ", "ALBA", " ALBA ", 'Ærø, "the" ferry']
_HEADER = "MMSI,BaseDateTime,LAT,LON"
_LINES = [
    "007,2023-1-31 2:0:0,41,-70",
    "7,x, 41 ,-70",
    "7,x, 41 ,-70\t",
    "",
    _HEADER,
    '1,"open',
    "1,2,41,-70,5",
    "1",
]


def _make_positions() -> list[dict]:
    rows = make_random_track(150, seed=1, vessel_type="70") + make_random_track(
        150, seed=1, mmsi=-5, source_file="", yyyymm=""
    )
    rows += make_random_track(
        90,
        seed=2,
        mmsi=2**63 - 1,
        source_file="a/ü*.csv",
        yyyymm="2023/02" * 60,
        transceiver_class="B",
    )
    rows += make_track(
        [(-70, 41)] * 250, mmsi=3, base_date_time=timestamp_at(60), sog=0.0
    ) + make_random_track(9, seed=3, mmsi=3)
    rows += [
        {"mmsi": 4, "lon": lon, "lat": lat, "sog": lon, "cog": lat}
        for lon, lat in product(_NUMBERS, repeat=2)
    ]
    rows += make_track(
        [(180, 90), (-180, -90), (179.999, 0), (-179.999, 0)], mmsi=5, sog=9.0
    )
    rows += make_track([(-70, 41)], mmsi=None) + make_track(
        [(-70, 41)], base_date_time=None
    )
    for year in (1969, 2200):
        rows += make_track(
            [(-70, 41)],
            mmsi=6,
            sog=3.0,
            base_date_time=datetime(year, 12, 31, 23, 59, 59, tzinfo=UTC),
        )
    return make_reports(
        row | {"vessel_name": name} for row, name in zip(rows, cycle(_NAMES))
    )


def _make_resends() -> list[dict]:
    combinations = product(
        [None, 3, 99], [None, timestamp_at(60), timestamp_at(90_000)], _NUMBERS[::2]
    )
    rows = [
        {
            "resend_id": i,
            "sent_at": timestamp_at(i % 2),
            "mmsi": mmsi,
            "base_date_time": timestamp,
            "lon": lon,
            "lat": 1.0,
        }
        for i, (mmsi, timestamp, lon) in enumerate(combinations)
    ]
    return rows + rows[-2:]


def _make_lines() -> list[dict]:
    headers_by_file = {
        "202301/a.csv": _HEADER,
        "202301/b.csv": "LON,x,LAT",
        "202401/c.CSV": _HEADER,
        "total.csv": "",
    }
    rows = [
        {"source_file": name, "line_no": 3 * i - 4, "line_text": line}
        for name, header in headers_by_file.items()
        for i, line in enumerate([header, *_LINES])
    ]
    return [
        *rows,
        {"source_file": "202302/header only.csv", "line_no": 9, "line_text": _HEADER},
    ]


def _archives() -> list[dict]:
    text = "\r\n".join([_HEADER, *_LINES])
    payloads = [
        b"",
        make_zip(),
        make_zip(("a/", ""), ("a/b.csv", text)),
        compress(text.encode()),
        compress(b""),
    ]
    combinations = enumerate(
        product(["202401", "", "20240"], ["a.zip", "a.csv.zst", "a.ZIP"], payloads)
    )
    return [
        {
            "archive_id": i,
            "feed_id": -1,
            "folder": folder,
            "archive_name": name,
            "payload": payload,
        }
        for i, (folder, name, payload) in combinations
    ]


def _make_catalog_tables() -> dict[str, list[dict]]:
    names = [
        f"AIS_{day}.zip"
        for day in ("2023_12_30", "2024_02_29", "2023_02_29", "2024_03_02")
    ] + [".zip", "x.zst"]
    pages = enumerate(
        product(
            [2012, 2024, 2024],
            [None, "", "".join(f"<A href='{name}'>" for name in names[1:] * 2)],
        )
    )
    folders_and_sizes = cycle([("", 5), ("", 0), ("202402", 5), ("", None), ("", 5)])
    entries = enumerate(zip([f"2024_{name}" for name in names] * 2, folders_and_sizes))
    return {
        "index_pages": [
            {
                "page_id": -i,
                "feed_id": 1,
                "base_url": "/",
                "index_year": year,
                "html": html,
            }
            for i, (year, html) in pages
        ],
        "download_listing": [
            {
                "entry_id": i,
                "feed_id": 1,
                "folder": folder,
                "file_name": name,
                "size_bytes": size,
            }
            for i, (name, (folder, size)) in entries
        ],
    }


def _make_layer_tables() -> dict[str, list[dict]]:
    shapes = [
        None,
        *[struct.pack(">BIdd", 0, 1, x, 41) for x in (-70, math.nan, math.inf)],
    ]
    broadcasts = [
        *product(["", "Zöne 1/*" * 60], [None, 1, 2], shapes),
        ("broken", 1, b""),
    ]
    drafts = enumerate([0.25, 0.35, math.nan, 1e21, None, 7.0])
    return {
        "gdb_broadcasts": [
            {"broadcast_id": i, "gdb_name": gdb_name, "mmsi": mmsi, "shape": shape}
            | {"base_date_time": timestamp_at(0), "voyage_id": i % 7}
            for i, (gdb_name, mmsi, shape) in enumerate(broadcasts)
        ],
        "gdb_vessels": [
            {
                "vessel_row_id": -i,
                "gdb_name": gdb_name,
                "mmsi": mmsi,
                "vessel_name": vessel_name,
                "length_m": i,
            }
            for i, (gdb_name, mmsi, vessel_name) in enumerate(
                product(["", "vessels only"], [None, 1], _NAMES)
            )
        ],
        "gdb_voyages": [
            {"voyage_row_id": i, "gdb_name": "", "voyage_id": i % 5, "draft_m": draft}
            for i, draft in drafts
        ],
    }


def _make_boxes() -> list[dict]:
    bounds = [
        (-70, 41, -70, 41),
        (-70.1, 40, -69.98, 41.05),
        (-1, -1, 0, 0),
        (-180, -90, 180, 90),
    ]
    bounds += [(170, 0, -170, 1), (None, 0, 1, 1), (0, 0, math.nan, 1)]
    return [
        {"box_id": i - 1, "box_kind": "port", **dict(zip(BOUNDS, box))}
        for i, box in enumerate(bounds)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    tables = {
        "ais_positions": _make_positions(),
        "ais_resends": _make_resends(),
        "csv_lines": _make_lines(),
    }
    tables |= {
        "archive_files": _archives(),
        "area_boxes": _make_boxes(),
        **_make_catalog_tables(),
        **_make_layer_tables(),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
