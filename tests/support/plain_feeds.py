"""Sequential, in-memory reference implementation of the feed jobs, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile

from routeloom import schemas

CORE_SCHEMAS = {
    "stops": schemas.GTFS_STOPS,
    "routes": schemas.GTFS_ROUTES,
    "trips": schemas.GTFS_TRIPS,
    "stop_times": schemas.GTFS_STOP_TIMES,
}
DEFAULTS = {
    "location_type": 0,
    "stop_sequence": 0,
    "pickup_type": 0,
    "drop_off_type": 0,
    "timepoint": 1,
}


def members(archive: dict) -> dict[str, bytes] | None:
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
        return {name: zip_file.read(name) for name in zip_file.namelist()}
    except zipfile.BadZipFile:
        return None


def parse_csv_rows(content: bytes) -> list[dict] | None:
    try:
        lines = io.StringIO(content.decode("utf-8-sig").lstrip("\r\n"), newline="")
    except UnicodeDecodeError:
        return None
    return list(csv.DictReader(lines))


def feed_id(archive: dict) -> str:
    return f"{archive['agency']}_{archive['fetched_at']:%Y%m%d}"


def landing_rows(archive: dict) -> dict[str, list[dict]] | None:
    """Return the landing rows for each core GTFS member, or None if the archive is unreadable."""
    contents = members(archive)
    csv_rows = (
        {
            name: parse_csv_rows(contents.get(f"{name}.txt", b""))
            for name in CORE_SCHEMAS
        }
        if contents is not None
        else None
    )
    if csv_rows is None or None in csv_rows.values():
        return None
    metadata = {
        "source_file": archive["source_file"],
        "agency": archive["agency"],
        "feed_id": feed_id(archive),
        "service_date": f"{archive['fetched_at']:%Y-%m-%d}",
        "loaded_at": archive["fetched_at"],
    }
    return {
        name: [
            {
                field.name: _parse_cell(row.get(field.name), field)
                for field in CORE_SCHEMAS[name]
            }
            | metadata
            for row in rows
        ]
        for name, rows in csv_rows.items()
    }


def load(
    archives: list[dict], landing: dict[str, list[dict]], skip_landed: bool
) -> dict[str, list[dict]]:
    """Load the archives in download order and return the resulting landing tables and load history."""
    landing = dict(landing)
    for archive in sorted(
        archives, key=lambda download: (download["fetched_at"], download["source_file"])
    ):
        rows = landing_rows(archive)
        agency_has_stops = any(
            stop["agency"] == archive["agency"] for stop in landing["landing_stops"]
        )
        if rows is None or (skip_landed and agency_has_stops):
            continue
        history_row = {
            "feed_id": feed_id(archive),
            "agency": archive["agency"],
            "last_load_date": f"{archive['fetched_at']:%Y-%m-%d}",
            "last_load_timestamp": archive["fetched_at"],
            "records_loaded": sum(map(len, rows.values())),
        }
        for table, new_rows in {
            **{f"landing_{name}": rows[name] for name in CORE_SCHEMAS},
            "load_history": [history_row],
        }.items():
            landing[table] = [
                row for row in landing[table] if row["feed_id"] != feed_id(archive)
            ] + new_rows
    return landing


def sync_outcome(archive: dict) -> dict:
    """Return the expected sync result for an archive, based on its member list rather than member contents."""
    result = {
        "source_file": archive["source_file"],
        "status": "error",
        "extracted_files": 0,
    }
    if len(archive["zip_bytes"]) < 4 or not archive["zip_bytes"].startswith(b"PK"):
        return result | {"problem": "not_zip"}
    try:
        member_names = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])).namelist()
    except zipfile.BadZipFile:
        return result | {"problem": "bad_zip"}
    result["missing_members"] = ",".join(
        sorted({f"{name}.txt" for name in CORE_SCHEMAS} - set(member_names))
    )
    result["has_calendar"] = (
        "calendar.txt" in member_names or "calendar_dates.txt" in member_names
    )
    if result["missing_members"]:
        return result | {"problem": "missing_members"}
    return result | {
        "status": "success",
        "extracted_files": sum(name.endswith(".txt") for name in member_names),
    }


def _parse_cell(cell: str | None, field) -> object:
    if field.dataType == schemas.STRING:
        return cell
    if field.dataType == schemas.INT:
        return (
            int(cell)
            if re.fullmatch(r" *[+-]?[0-9]+ *", cell or "")
            else DEFAULTS.get(field.name)
        )
    try:
        return float(cell or "")
    except ValueError:
        return None
