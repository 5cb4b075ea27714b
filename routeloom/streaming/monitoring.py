"""Streaming jobs that monitor the volume and freshness of the live stream."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from routeloom import tables
from routeloom.functions.basics import first_match
from routeloom.functions.clock import DAY, MINUTE, age_seconds, age_text
from routeloom.reports.live import ACTIVE_FOR, last_seen, volume_counts
from routeloom.storage.merge import find_existing_partitions
from routeloom.storage.scratch import cached
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.running import once_per_batch


def count_hourly(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a job that counts reports per agency and landing hour, including the current hour.

    Each batch's counts are added to the stored totals, so hours are never finalized and late reports always count.
    """

    def merge_counts(batch_df: DataFrame, marks: Marks) -> None:
        table = warehouse.table(tables.HOURLY_COUNTS)
        by_hour = batch_df.groupBy(
            "agency", F.date_trunc("hour", "consumed_at").alias("hour_start")
        )
        with cached(by_hour.agg(*volume_counts())) as counts:
            partitions = find_existing_partitions(table, counts)
            sums = (
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in table.spec.key
            )
            table.rewrite(
                partitions,
                counts.unionByName(table.read(partitions))
                .groupBy(*table.spec.key)
                .agg(*sums),
                marks,
            )

    return once_per_batch(landed, warehouse, tables.HOURLY_COUNTS, merge_counts)


def track_activity(
    landed: DataFrame, warehouse: Warehouse, now: datetime | None = None
) -> DataStreamWriter:
    """Build a job that maintains the activity table used by `compute_freshness`.

    Reports from the last hour are counted by the second in which they were last seen. Older reports can
    never become recent again, so each batch rolls them up into one row per agency. If `now` is omitted,
    each batch uses the current timestamp.
    """
    seen_at = F.date_trunc("second", last_seen()).alias("seen_at")
    activity = landed.select(
        "agency",
        seen_at,
        F.lit(1).alias("reports"),
        F.col("consumed_at").alias("latest_at"),
    )
    cutoff = (F.current_timestamp() if now is None else F.lit(now)) - F.lit(ACTIVE_FOR)

    def merge_activity(batch_df: DataFrame, marks: Marks) -> None:
        table = warehouse.table(tables.STREAM_ACTIVITY)
        recent_seen_at = F.when(F.col("seen_at") >= cutoff, F.col("seen_at")).alias(
            "seen_at"
        )
        by_second = table.read().unionByName(batch_df).groupBy("agency", recent_seen_at)
        table.overwrite(
            by_second.agg(
                F.sum("reports").alias("reports"), F.max("latest_at").alias("latest_at")
            ),
            marks,
        )

    return once_per_batch(activity, warehouse, tables.STREAM_ACTIVITY, merge_activity)


def compute_freshness(activity: DataFrame, now: datetime) -> DataFrame:
    """Return whether each agency reported in the last hour, and the age of its latest report."""
    recent_count = F.when(
        F.col("seen_at") >= now - ACTIVE_FOR, F.col("reports")
    ).otherwise(0)
    age = F.col("age_seconds")
    band = first_match(
        [(age < MINUTE, "good"), (age < 5 * MINUTE, "warning"), (age <= DAY, "bad")],
        "none",
    )
    agency_stats = activity.groupBy("agency").agg(
        F.sum("reports").alias("total_rows"),
        F.sum(recent_count).alias("recent_rows"),
        F.when(F.sum(recent_count) > 0, "active").otherwise("inactive").alias("status"),
        F.max("latest_at").alias("latest_at"),
        F.floor(age_seconds(F.max("latest_at"), now)).alias("age_seconds"),
    )
    return agency_stats.withColumns({"freshness_band": band, "age_text": age_text(age)})
