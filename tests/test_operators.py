"""Compare the generic operators to equivalent plain windows and joins on skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from routeloom.operators import dedup, joins, ranking, sequences
from routeloom.operators.hierarchy import resolve_roots
from routeloom.operators.unions import sum_over_unions
from routeloom.storage.scratch import Scratch
from tests.support.comparing import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with unique IDs, key 0 on about half the rows, and some null keys and values."""
    return spark.range(0, 3_000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(pmod(hash(id), 12), 3)) AS key",
        "pmod(hash(id, 1), 4000) - 2000 AS instant",
        "nullif(pmod(hash(id, 2), 4), 0) AS value",
    )


def with_row_number(df, *order_by):
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )


def test_first_and_last_per_key_treat_null_as_lowest(rows):
    sorted_rows = sorted(
        collect_sorted_tuples(rows, "key", "value", "id"),
        key=lambda row: (row[1] or 0, row[2]),
    )
    first_ids = {key: row_id for key, _, row_id in reversed(sorted_rows)}
    last_ids = {key: row_id for key, _, row_id in sorted_rows}
    assert (
        dict(
            collect_sorted_tuples(
                dedup.first_per_key(rows, ["key"], ["value", "id"]), "key", "id"
            )
        )
        == first_ids
    )
    assert (
        dict(
            collect_sorted_tuples(
                dedup.last_per_key(rows, ["key"], ["value", "id"]), "key", "id"
            )
        )
        == last_ids
    )
    assert (
        dict(
            collect_sorted_tuples(
                dedup.greatest_per_key(rows, ["key"], ["value"]), "key", "id"
            )
        )
        == last_ids
    )


@pytest.mark.parametrize("longest", [1, 7, 5_000])
def test_positive_gaps_match_plain_window(rows, longest):
    gap = F.col("instant") - F.lag("instant").over(
        Window.partitionBy("key").orderBy("instant", "id")
    )
    expected_df = rows.withColumn("gap", gap).filter(F.col("gap").between(1, longest))
    assert_same_rows(
        sequences.compute_positive_gaps(rows, ["key"], "instant", "id", longest, "gap"),
        expected_df,
    )


@pytest.mark.parametrize("chunk_size", [1, 17, 5_000])
def test_with_lag_crosses_chunk_boundaries(rows, chunk_size):
    chunked_df = rows.withColumn("chunk", F.floor(F.col("id") / chunk_size))
    expected_df = chunked_df.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        sequences.with_lag(chunked_df, "key", "chunk", ["id"], "value", "before"),
        expected_df,
    )


@pytest.mark.parametrize("count", [3, 1_200])
def test_top_per_group(rows, count):
    expected_df = with_row_number(rows, "instant", "id").filter(F.col("place") <= count)
    assert_same_rows(
        ranking.top_per_group(rows, ["key"], ["instant", "id"], count, "place"),
        expected_df,
    )


def test_top_adds_rank_column(rows):
    assert collect_sorted_tuples(
        ranking.top(rows, [F.desc("id")], 2, "place"), "place", "id"
    ) == [(1, 2_999), (2, 2_998)]


def test_salted_join_matches_left_join_and_distributes_skewed_key(spark, rows):
    right_df = spark.range(40).selectExpr(
        "CAST(nullif(id % 5, 4) AS int) AS key", "id AS partner"
    )
    joined_df = joins.salted_join(rows, right_df, "key", pairs_per_task=500)
    assert_same_rows(joined_df, rows.join(right_df, "key", "left"))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert (
        max(count for _, count in collect_sorted_tuples(partition_counts_df))
        < 1_500 * 8 / 2
    )


def test_sum_over_unions_matches_plain_join(spark, rows):
    sets_df = rows.groupBy(
        "key", F.expr("nullif(pmod(instant, 500), 7) AS element")
    ).count()
    sets_df = sets_df.withColumn("weight", F.col("element") * 2)
    members_df = (
        spark.range(60)
        .selectExpr("nullif(id % 25, 3) AS team", "pmod(hash(id), 14) AS key")
        .distinct()
    )
    elements_df = (
        members_df.join(sets_df, "key")
        .groupBy("team", "element", "weight")
        .agg(F.sum("count").alias("count"))
    )
    expected_df = elements_df.groupBy("team").agg(
        F.sum("weight").alias("weight"), F.sum("count").alias("count")
    )
    assert_same_rows(
        sum_over_unions(members_df, sets_df, "key", "element", ["weight"], ["count"]),
        expected_df,
    )


def test_sum_over_unions_avoids_join_explosion_on_large_shared_set(spark):
    # A plain join would produce ten billion rows.
    size = 100_000
    sets_df = spark.range(2 * size).selectExpr(
        f"greatest(id, {size - 1}) AS key", "id AS element", "1 AS one"
    )
    members_df = spark.range(size).selectExpr(
        "id AS team", f"explode(array({size - 1}, {size} + id)) AS key"
    )
    totals_df = sum_over_unions(members_df, sets_df, "key", "element", ["one"], [])
    assert collect_sorted_tuples(totals_df.groupBy("one").count()) == [(size + 1, size)]


def test_null_keys_match_in_semi_and_anti_joins_but_not_lookup_join(spark):
    left_df = spark.sql("VALUES (1), (2), (NULL) AS facts(key)")
    right_df = spark.sql("VALUES (1, 'one'), (NULL, 'none') AS names(key, name)")
    assert dict(
        collect_sorted_tuples(joins.lookup_join(left_df, right_df, ["key"]))
    ) == {1: "one", 2: None, None: None}
    assert set(
        collect_sorted_tuples(joins.semi_join(left_df, right_df.select("key")))
    ) == {(1,), (None,)}
    assert collect_sorted_tuples(joins.anti_join(left_df, right_df.select("key"))) == [
        (2,)
    ]


def test_resolve_roots_follows_long_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(40)]
    cycles = [(100, 100), (101, 102), (102, 101), (103, 101)]
    edges_df = spark.createDataFrame(
        [*chain, *cycles, (200, None)], "node int, parent int"
    )
    with Scratch(spark) as scratch:
        assert collect_sorted_tuples(resolve_roots(edges_df, scratch)) == [
            *((node, 0, node) for node in range(40)),
            (200, 200, 0),
        ]


def test_approx_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).selectExpr("nullif(CAST(id AS string), '0') AS key", "id")
    filtered_df = joins.approx_semi_join(df, df.filter("id % 4 = 0").select("key"))
    assert filtered_df.filter("id % 4 = 0").count() == 100_000
    assert filtered_df.count() < 100_300
