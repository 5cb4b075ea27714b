"""Live pipeline: produce messages to a topic, consume them and reconcile the counts."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.operators.joins import semi_join
from routeloom.raw.merges import merge_landed_departures
from routeloom.session import run_concurrently
from routeloom.sources.streams import Stream
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.consumers import land_reports
from routeloom.streaming.messages import POSITION_COLUMNS, polled_at
from routeloom.streaming.producer import produce
from routeloom.streaming.running import run_available
from routeloom.streaming.topics import KafkaTopic, Topic, select_topic_messages


def run_live(
    warehouse: Warehouse,
    files: Stream,
    topic: Topic,
    *concurrent_steps: Callable[[], None]
) -> None:
    """Publish new data from a stream of polled files, consume it, merge it into the raw layer and stop.

    Reports are timestamped by poll time rather than broker arrival time, so the result does not depend
    on how files are split across runs. Each of the three steps resumes where it left off.
    `concurrent_steps` run alongside the producer and finish before consumption starts.
    """
    consumed_at = polled_at() if isinstance(topic, KafkaTopic) else None
    run_concurrently(
        warehouse.spark,
        [partial(run_available, produce, [files], warehouse, topic), *concurrent_steps],
    )
    run_available(land_reports, topic.subscribe(), warehouse, topic.name, consumed_at)
    merge_landed_departures(warehouse, warehouse)


def reconcile_message_counts(warehouse: Warehouse, topic: Topic) -> DataFrame:
    """Return hourly counts of received, landed and rejected messages for a stored topic."""

    def count_by_hour(df: DataFrame, time_col: str, **counts: Column) -> DataFrame:
        per_hour = df.groupBy(F.date_trunc("hour", time_col).alias("received_hour"))
        return per_hour.agg(*(count.alias(name) for name, count in counts.items()))

    topic_df = topic.read().withColumn("is_backlog", F.isnull("segment"))
    messages = (
        select_topic_messages(topic_df, topic.name)
        .select(*POSITION_COLUMNS, "received_at", "is_backlog")
        .distinct()
    )
    landed, rejected = (
        semi_join(
            warehouse.read(spec).filter("message_offset IS NOT NULL"),
            messages.select(*POSITION_COLUMNS),
        )
        for spec in (tables.LANDING_DEPARTURES, tables.REJECTED_MESSAGES)
    )
    backlog_count = F.count_if("is_backlog")
    produced_count = F.count_if(~F.col("is_backlog"))
    count_dfs = (
        count_by_hour(
            messages,
            "received_at",
            backlog_messages=backlog_count,
            produced_messages=produced_count,
        ),
        count_by_hour(
            landed,
            "consumed_at",
            landed_rows=F.count("*"),
            distinct_ids=F.count_distinct("id"),
        ),
        count_by_hour(rejected, "received_at", rejected_messages=F.count("*")),
    )
    hourly_counts = reduce(
        lambda left, right: left.join(right, "received_hour", "full"), count_dfs
    ).fillna(0)
    return hourly_counts.select(
        "received_hour",
        "backlog_messages",
        "produced_messages",
        "landed_rows",
        "rejected_messages",
        "distinct_ids",
    )
