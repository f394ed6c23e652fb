"""Schema and CSV header names for the 17 position columns."""

# Column name -> CSV header name, in the standard order of published position files.
HEADER_NAMES = {
    "mmsi": "MMSI",
    "base_date_time": "BaseDateTime",
    "lat": "LAT",
    "lon": "LON",
    "sog": "SOG",
    "cog": "COG",
    "heading": "Heading",
    "vessel_name": "VesselName",
    "imo": "IMO",
    "call_sign": "CallSign",
    "vessel_type": "VesselType",
    "nav_status": "Status",
    "length_m": "Length",
    "width_m": "Width",
    "draft_m": "Draft",
    "cargo": "Cargo",
    "transceiver_class": "TransceiverClass",
}

POSITION_COLUMNS = tuple(HEADER_NAMES)
STANDARD_HEADER = ",".join(HEADER_NAMES.values())

REPORT_KEY = ("mmsi", "base_date_time")
NUMBER_COLUMNS = ("lat", "lon", "sog", "cog", "heading")
TEXT_COLUMNS = tuple(
    name for name in POSITION_COLUMNS if name not in REPORT_KEY + NUMBER_COLUMNS
)

POSITION_SCHEMA = ", ".join(
    ["mmsi bigint", "base_date_time timestamp"]
    + [f"{name} double" for name in NUMBER_COLUMNS]
    + [f"{name} string" for name in TEXT_COLUMNS]
)

# Position columns plus the ingestion metadata added when loading CSV files into a table or database.
LOADED_COLUMNS = ("source_file", "line_no", "yyyymm", "source_label", *POSITION_COLUMNS)
LOADED_SCHEMA = f"source_file string, line_no bigint, yyyymm string, source_label string, {POSITION_SCHEMA}"
