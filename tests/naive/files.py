"""Pure-Python reference parsers for CSV lines, HTML links, archives and WKB points."""

import io
import math
import re
import struct
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from html.parser import HTMLParser

import zstandard

from tests.naive.tracks import group_rows
from wakeline.operators.boxes import Box
from wakeline.schema import HEADER_NAMES, NUMBER_COLUMNS


def split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def _parse_number(number_type: type, text: str) -> float | None:
    try:
        return (
            number_type(text.strip())
            if set(text.strip()) <= set("0123456789+-.eE")
            else None
        )
    except ValueError:
        return None


def number(text: str) -> float | None:
    value = _parse_number(float, text)
    return value if value is not None and math.isfinite(value) else None


def whole_number(text: str) -> int | None:
    value = _parse_number(int, text)
    return value if value is not None and -(2**63) <= value < 2**63 else None


def time(text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)[T ](\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=UTC)
    except ValueError:
        return None


def read_lines(lines: list[dict]) -> Iterator[dict]:
    """Yield each data line of one file with its ``kind``, raw field values (``texts``) and typed columns."""
    header = split(lines[0]["line_text"]) if lines else []
    for line in lines[1:]:
        fields = split(line["line_text"])
        kind = "malformed" if fields is None or len(fields) > len(header) else "record"
        fields_by_name = dict(
            reversed(list(zip(header, (fields or []) + [""] * len(header))))
        )
        raw_values = {
            column: fields_by_name.get(name, "")
            for column, name in HEADER_NAMES.items()
        }
        typed_values = {column: number(raw_values[column]) for column in NUMBER_COLUMNS}
        typed_values |= {
            "mmsi": whole_number(raw_values["mmsi"]),
            "base_date_time": time(raw_values["base_date_time"]),
        }
        kind = kind if line["line_text"].strip() else "blank"
        yield line | raw_values | typed_values | {
            "kind": kind,
            "texts": raw_values,
            "header": lines[0]["line_text"],
        }


def parse_csv_files(rows: Iterable[dict]) -> dict[str, list[dict]]:
    """Map each CSV file name to its ordered lines, adding the top-level directory to each as ``yyyymm``."""
    lines = sorted(rows, key=lambda line: (line["source_file"], line["line_no"]))
    lines_with_month = [
        line | {"yyyymm": line["source_file"].split("/")[0]} for line in lines
    ]
    return {
        name: group
        for (name,), group in group_rows(lines_with_month, "source_file").items()
        if name.endswith(".csv")
    }


def is_position(line: dict) -> bool:
    return (
        line["kind"] == "record"
        and line["mmsi"] is not None
        and line["base_date_time"] is not None
    )


def is_month(text: str) -> bool:
    return len(text) == 6 and text.isascii() and text.isdigit()


def in_box(box: Box, lon: float | None, lat: float | None) -> bool:
    return (
        None not in (lon, lat)
        and box.min_lon <= lon <= box.max_lon
        and box.min_lat <= lat <= box.max_lat
    )


def extract_archive_links(html: str) -> list[str]:
    parser, tags = HTMLParser(), []
    parser.handle_starttag = lambda name, attributes: tags.append(
        (name, dict(attributes).get("href") or "")
    )
    parser.feed(html)
    return [
        href
        for name, href in tags
        if name == "a" and href.endswith((".zip", ".csv.zst"))
    ]


def read_archive_members(archive: dict) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each member, or None if the archive is corrupt."""
    name = archive["archive_name"]
    payload = archive["payload"]
    try:
        if name.endswith(".zip"):
            zip_file = zipfile.ZipFile(io.BytesIO(payload))
            return [
                (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
            ]
        content = b""
        while True:
            decompressor = zstandard.ZstdDecompressor().decompressobj()
            content += decompressor.decompress(payload)
            if not (payload := decompressor.unused_data):
                return [(name[:-4], content)] if decompressor.eof else None
    except Exception:
        return None


def read_csv_members(archive: dict) -> Iterator[list[dict]]:
    """Yield the lines of each CSV member. A corrupt archive yields nothing."""
    for member_no, (name, content) in enumerate(read_archive_members(archive) or [], 1):
        if name.endswith(".csv"):
            metadata = {
                "archive_id": archive["archive_id"],
                "member_no": member_no,
                "member": name,
            }
            yield [
                metadata
                | {"line_no": line_no, "line_text": line.decode(errors="replace")}
                for line_no, line in enumerate(content.splitlines(), 1)
            ]


def decode_point(wkb: bytes | None) -> dict:
    state = "missing" if wkb is None else "invalid"
    x = None
    y = None
    if wkb and len(wkb) >= 21 and wkb[0] in (0, 1):
        geometry_type, *coords = struct.unpack_from("><"[wkb[0]] + "Idd", wkb, 1)
        if (geometry_type, len(wkb)) in ((1, 21), (1001, 29)):
            state, x, y = (
                ("empty", None, None)
                if any(map(math.isnan, coords))
                else ("point", *coords)
            )
    return {"shape_state": state, "x": x, "y": y}
