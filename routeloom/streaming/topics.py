"""Topics for keyed messages, backed by Kafka or by a warehouse directory when there is no broker.

Messages use the `queue_messages` schema. The topic assigns each new message its position (partition and offset).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from routeloom import schemas
from routeloom.sources.streams import Stream, file_stream_reader
from routeloom.storage.location import Location
from routeloom.storage.warehouse import Warehouse

DEPARTURES_TOPIC = "departures"
STORAGE_EVENTS_TOPIC = "storage-events"
# Default batch size limits for file and Kafka sources. Consumers cache each batch.
FILES_PER_BATCH = 1_000
MESSAGES_PER_BATCH = 10_000_000

_MESSAGES_PER_FILE = 1_000_000
_STORED_MESSAGE_SCHEMA = schemas.drop_fields(schemas.QUEUE_MESSAGES, "topic")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str = DEPARTURES_TOPIC
    messages_per_batch: int = MESSAGES_PER_BATCH

    def writer(self, messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        """Build a job that publishes a stream of messages to this topic."""
        writer = messages.selectExpr(
            "message_key AS key", "message_value AS value"
        ).writeStream.format("kafka")
        checkpoint = warehouse.checkpoint(f"to_broker_{self.name}")
        return writer.options(
            **{"kafka.bootstrap.servers": self.servers},
            topic=self.name,
            checkpointLocation=checkpoint,
        )

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def subscribe(self) -> list[Stream]:
        """Stream the topic from its earliest offset."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )
        return [Stream(from_kafka_records(records), f"broker/{self.name}")]

    def read(self) -> DataFrame:
        """Read all messages that the broker still retains."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each producer writes to a subdirectory via Spark's exactly-once file sink."""

    folder: Location
    name: str = DEPARTURES_TOPIC
    files_per_batch: int | None = FILES_PER_BATCH

    def writer(self, messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        """Build a job that publishes a stream of messages to this topic."""
        return messages.writeStream.format("parquet").options(
            path=(self.folder / warehouse.progress_name("producer")).uri,
            maxRecordsPerFile=_MESSAGES_PER_FILE,
            checkpointLocation=warehouse.checkpoint(f"to_folder_{self.name}"),
        )

    def subscribe(self) -> list[Stream]:
        """Return one stream per producer, starting from its earliest message."""
        spark = self.folder.spark
        producer_dirs = self._parts()
        readers = (
            file_stream_reader(spark, self.files_per_batch) for _ in producer_dirs
        )
        return [
            Stream(self._messages(path, reader), path.qualified_uri())
            for path, reader in zip(producer_dirs, readers)
        ]

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        spark = self.folder.spark
        empty_df = spark.createDataFrame(
            [], schemas.record(schemas.QUEUE_MESSAGES, segment=schemas.STRING)
        ).limit(0)
        return reduce(
            DataFrame.unionByName,
            (self._messages(path, spark.read) for path in self._parts()),
            empty_df,
        )

    def _parts(self) -> list[Location]:
        return [self.folder / name for name in self.folder.names()]

    def _messages(
        self, producer_dir: Location, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        """Read one producer's messages and add their position columns.

        Messages copied from a broker keep their partition and offset. All others use their file name and row index.
        """
        position_columns = {
            "topic": F.lit(self.name),
            "segment": F.when(F.isnull("message_offset"), F.col("_metadata.file_name")),
            "partition_no": F.zeroifnull("partition_no"),
            "message_offset": F.coalesce("message_offset", "_metadata.row_index"),
        }
        return (
            reader.schema(_STORED_MESSAGE_SCHEMA)
            .parquet(producer_dir.uri)
            .withColumns(position_columns)
        )


Topic = KafkaTopic | FolderTopic


def open_topic(
    warehouse: Warehouse,
    name: str = DEPARTURES_TOPIC,
    kafka_servers: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> Topic:
    """Return a Kafka topic if `kafka_servers` is set, otherwise a file-backed topic in the warehouse."""
    if kafka_servers:
        return KafkaTopic(warehouse.spark, kafka_servers, name, messages_per_batch)
    return FolderTopic(warehouse.files("topics") / name, name, files_per_batch)


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS message_offset",
        "CAST(key AS string) AS message_key",
        "CAST(value AS string) AS message_value",
        "timestamp AS received_at",
    )


def select_topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Filter messages to one topic and set `segment` so that positions are unique across topics and files."""
    file_segment = (
        F.col("segment")
        if "segment" in messages.columns
        else F.lit(None).cast("string")
    )
    segment = F.coalesce(file_segment, F.nullif("topic", F.lit(DEPARTURES_TOPIC)))
    return messages.filter(F.col("topic") == topic).withColumn("segment", segment)


def is_broker_position(topic: str) -> Column:
    """Return whether a message's position was assigned by a broker for the given topic."""
    return F.coalesce("segment", F.lit(DEPARTURES_TOPIC)) == topic
