"""Test data builders. All agencies, stops, documents and corrupt files here are synthetic."""

import io
import json
import uuid
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from routeloom.schemas import INPUT_TABLES


class InputFolder:
    """Input tables stored as Parquet directories, which tests append to one file at a time."""

    def __init__(self, input_dir: Path):
        self.folder, self.path = input_dir, str(input_dir)
        for table_name in INPUT_TABLES:
            (input_dir / f"{table_name}.parquet").mkdir(parents=True)

    def add(self, **tables: Iterable[dict]) -> str:
        for table_name, rows in tables.items():
            table_dir = self.folder / f"{table_name}.parquet"
            pq.write_table(
                make_arrow_table(table_name, rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        return self.path


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def read_sample_rows(sample_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(sample_dir / f"{table_name}.parquet").to_pylist()


def at(text: str) -> datetime:
    """Parse a string like '11-20 08:05' as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def epoch(text: str) -> int:
    return int(at(text).timestamp())


def report(
    report_id: str,
    scheduled: str = "11-20 08:00",
    delay: int = 0,
    landed: str | None = None,
    **overrides,
) -> dict:
    """Build a landing departure report for route A:r at stop A:s. `landed` defaults to the scheduled time."""
    return {
        "id": report_id,
        "global_stop_id": "A:s",
        "global_route_id": "A:r",
        "agency": "A",
        "scheduled_departure_time": epoch(scheduled),
        "departure_time": epoch(scheduled) + delay,
        "is_real_time": True,
        "delay_seconds": delay,
        "consumed_at": at(landed or scheduled),
    } | overrides


def reports(scheduled: str, *delays: int | None, **overrides) -> list[dict]:
    """Build one report per delay, each with a unique ID."""
    return [
        report(
            uuid.uuid4().hex, scheduled, delay or 0, delay_seconds=delay, **overrides
        )
        for delay in delays
    ]


def landed(agency: str = "A", day: str = "11-01", **overrides) -> dict:
    """Build a row for any timetable or calendar landing table, in the agency's feed for `day`."""
    feed_metadata = {
        "agency": agency,
        "feed_id": f"{agency}_{at(day):%Y%m%d}",
        "loaded_at": at(day),
    }
    return (
        feed_metadata
        | {"service_date": f"2025-{day}", "stop_sequence": 0, "location_type": 0}
        | overrides
    )


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def feed(stop_id: str = "s", **overrides: str | bytes | None) -> dict[str, str | bytes]:
    """Build GTFS archive members with one stop, route, trip and stop time. Pass None to omit a member."""
    defaults = {
        "stops": f"stop_id,stop_name\n{stop_id},Quay\n",
        "routes": "route_id,route_type\nr,3\n",
        "trips": f"trip_id,route_id,service_id\nto_{stop_id},r,daily\n",
        "stop_times": f"trip_id,stop_id,stop_sequence,departure_time\nto_{stop_id},{stop_id},1,08:00:00\n",
    }
    return {
        f"{name}.txt": content
        for name, content in (defaults | overrides).items()
        if content is not None
    }


def make_download(agency: str, fetched_at: str, content: dict | bytes) -> dict:
    return {
        "source_file": f"gtfs/{agency}/raw/{at(fetched_at):%m%d_%H%M}.zip",
        "agency": agency,
        "feed_url": f"https://feeds.example/{agency}",
        "fetched_at": at(fetched_at),
        "zip_bytes": content if isinstance(content, bytes) else make_zip(content),
    }


def item(
    departure: int | None = 1_000, scheduled: int | None = 1_000, **overrides
) -> dict:
    return {
        "departure_time": departure,
        "scheduled_departure_time": scheduled,
    } | overrides


def route(*items: dict | None, route_id: str | None = "A:r", **overrides) -> dict:
    return {
        "global_route_id": route_id,
        "itineraries": [{"schedule_items": list(items)}],
    } | overrides


def entry(*routes: dict | None, stop_id: str | None = "A:s") -> dict:
    return {
        "stop": {"global_stop_id": stop_id},
        "departures": {"route_departures": list(routes)},
    }


def polled(number: int, document: object, ingested: str | None = None) -> dict:
    """Build a polled file row, by default ingested `number` minutes after 08:00. Strings are stored as is."""
    return {
        "ingestion_id": number,
        "ingestion_timestamp": (
            at(ingested) if ingested else at("11-28 08:00") + timedelta(minutes=number)
        ),
        "source_file": f"live/poll_{number}.json",
        "raw_json": document if isinstance(document, str) else json.dumps(document),
    }


def message(
    offset: int, value: object, received: str = "12-01 17:30", topic: str = "departures"
) -> dict:
    return {
        "message_offset": offset,
        "topic": topic,
        "partition_no": 0,
        "message_value": json.dumps(value) if isinstance(value, dict | list) else value,
        "received_at": at(received),
    }
