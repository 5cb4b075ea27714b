"""Test that sharding balances shard sizes and co-locates linked documents."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from routeloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import generate_text, table, with_colliding_columns
from tests.support.comparing import collect_sorted_tuples


def assert_shards_balanced_and_contiguous(
    assignments, num_shards: int, slack: float
) -> None:
    rows = collect_sorted_tuples(assignments, "shard", "slot", "size")
    mean_shard_size = sum(size for *_, size in rows) / num_shards
    max_doc_size = max(size for *_, size in rows)
    for shard_id in range(num_shards):
        slots, sizes = zip(
            *((slot, size) for shard, slot, size in rows if shard == shard_id)
        )
        assert list(slots) == list(range(len(slots)))
        assert (
            mean_shard_size * (1 - slack * num_shards) - max_doc_size
            <= sum(sizes)
            <= max(mean_shard_size * (1 + slack), mean_shard_size + max_doc_size)
        )


def test_duplicate_texts_share_a_shard_regardless_of_row_order_and_partitioning(spark):
    rows = [
        (doc_id, generate_text(min(doc_id, doc_id % 900), 10 + doc_id % 900 % 30))
        for doc_id in range(1_100)
    ]
    assignments = assign_shards(table(spark, rows))
    assert_shards_balanced_and_contiguous(assignments, 8, slack=0)
    assert assignments.select("digest", "shard").distinct().count() == 900
    assert collect_sorted_tuples(
        assign_shards(table(spark, rows[::-1]).repartition(5))
    ) == collect_sorted_tuples(assignments)


def test_oversized_duplicate_group_fills_a_shard_without_exceeding_capacity(spark):
    assignments = assign_shards(
        table(
            spark,
            [
                (doc_id, generate_text(doc_id * (doc_id % 3 > 0), 20))
                for doc_id in range(3_000)
            ],
        )
    )
    assert_shards_balanced_and_contiguous(assignments, 8, slack=0.01)
    assert (
        max(
            Counter(
                collect_sorted_tuples(assignments.filter("doc_id % 3 = 0"), "shard")
            ).values()
        )
        > 300
    )


def test_few_intra_community_links_cross_shards(spark):
    rng = random.Random(4)
    links = [
        (doc_id, doc_id // 10 * 10 + rng.randrange(10))
        for doc_id in range(1_200)
        for _ in range(5)
    ]
    docs = table(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(1_200)]
    )
    assignments = assign_shards(
        docs,
        4,
        table(spark, [*links, (1, None), (1, 99_999)], "a long, b long"),
        slack=0.03,
    )
    assert_shards_balanced_and_contiguous(assignments, 4, slack=0.03)
    shard_by_doc_id = dict(collect_sorted_tuples(assignments, "doc_id", "shard"))
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in links
    ) < 0.15 * len(links)


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None),
        (None, ""),
        (1, "é"),
        (1, "é"),
        (1, "other"),
        (2, "long " * 200_000),
    ]
    docs = with_colliding_columns(table(spark, rows), "shard", "slot")
    assignments = assign_shards(docs)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert (
        Counter(collect_sorted_tuples(assignments, "doc_id", "size", "text_crc32"))
        == expected
    )

    write_shards(docs, assignments, str(tmp_path / "shards"))
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert Counter(
        (row["doc_id"], (row["text"] or "").encode()) for row in written_rows
    ) == Counter(contents)
    assert len({(row["shard"], row["slot"]) for row in written_rows}) == len(rows)


def test_single_shard_holds_all_rows_and_zero_shards_raises(spark):
    docs = table(spark, [(1, "a"), (2, "a"), (3, "b")])
    assert collect_sorted_tuples(assign_shards(docs, 1), "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]
    with pytest.raises(ValueError, match="shards"):
        assign_shards(docs, 0)
