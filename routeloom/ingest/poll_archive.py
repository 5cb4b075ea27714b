"""Archive polled documents partitioned by ingestion hour, and record a notice of each for downstream loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.clock import folder_hour
from routeloom.schemas import STRING, TIMESTAMP, record
from routeloom.storage.merge import insert_missing
from routeloom.storage.scratch import cached
from routeloom.storage.warehouse import Warehouse

_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}
_ARCHIVE_SCHEMA = record(
    document_id=STRING,
    source_file=STRING,
    ingested_at=TIMESTAMP,
    raw_json=STRING,
    **dict.fromkeys(_PARTITION_FORMATS, STRING),
)
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class DocumentArchive:
    """A JSON Lines archive for one document type, partitioned by year, month, day and hour.

    A document is a file name and its raw content, which may be malformed. Each line wraps that content
    unchanged, so an hourly partition holds a few large files instead of one small file per poll.
    """

    def __init__(self, warehouse: Warehouse, kind: str):
        self.warehouse = warehouse
        self.kind = kind
        self.location = warehouse.files(kind)

    def store(self, files: DataFrame) -> None:
        """Write each new document once, partitioned by its earliest ingestion hour, and record its notice.

        The notices table tracks archived documents. A failed run may have written documents without
        their notices, so the input is also deduplicated against the target partitions.
        """
        notices = self.warehouse.table(tables.DOCUMENT_NOTICES)
        new_documents = _deduplicate_documents(files).join(
            notices.read(), "document_id", "left_anti"
        )
        with cached(new_documents):
            time_range = new_documents.agg(
                *(F.unix_seconds(agg_fn("ingested_at")) for agg_fn in (F.min, F.max))
            ).first()
            if time_range[0] is None:
                return
            hour_range = [
                datetime.fromtimestamp(ts, UTC).replace(minute=0, second=0)
                for ts in time_range
            ]
            partition_columns = {
                name: F.date_format("ingested_at", fmt)
                for name, fmt in _PARTITION_FORMATS.items()
            }
            (
                new_documents.join(self.read(*hour_range), "document_id", "left_anti")
                .withColumns(partition_columns)
                .hint("rebalance", *partition_columns)
                .write.partitionBy(*partition_columns)
                .options(**_JSON_OPTIONS)
                .json(self.location.uri, mode="append")
            )
        notice_rows = self.read(*hour_range).select(
            "document_id",
            F.lit(self.kind).alias("type"),
            "path",
            F.col("ingested_at").alias("timestamp"),
        )
        insert_missing(notices, notice_rows)

    def read(
        self, first_hour: datetime | None = None, last_hour: datetime | None = None
    ) -> DataFrame:
        """Read archived documents with their `path`, optionally limited to a range of hourly partitions."""
        self.location.make_folder()
        reader = self.warehouse.spark.read.schema(_ARCHIVE_SCHEMA).options(
            **_JSON_OPTIONS
        )
        documents = reader.json(self.location.uri).withColumn(
            "path", F.col("_metadata.file_path")
        )
        partition_path = F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in _PARTITION_FORMATS)
        )
        if first_hour:
            documents = documents.filter(
                folder_hour(F.concat(partition_path, F.lit("/"))).between(
                    first_hour, last_hour
                )
            )
        return documents.withColumn("folder", partition_path)


def summarize_partitions(documents: DataFrame) -> DataFrame:
    return documents.groupBy("folder").agg(
        F.count("*").alias("document_count"),
        F.sum(F.octet_length("raw_json")).alias("total_bytes"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _deduplicate_documents(files: DataFrame) -> DataFrame:
    document_id = F.sha2(F.concat(F.sha2("source_file", 256), "raw_json"), 256)
    grouped = files.groupBy(document_id.alias("document_id"), "source_file", "raw_json")
    return grouped.agg(F.min("ingestion_timestamp").alias("ingested_at"))
