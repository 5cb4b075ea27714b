"""Tests for benchmark decontamination, using synthetic benchmark items."""

import numpy as np
import pytest

from routeloom.llm.decontamination import (
    WindowMatching,
    drop_contaminated,
    leaks,
    mark_leaks,
)
from routeloom.llm.decontamination.simhash import HammingIndex, SlidingSimHash
from routeloom.llm.support import frames
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.comparing import collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


@pytest.fixture
def leaks_in(spark):
    def collect_leaks(texts, items, **matching_options):
        docs = table(spark, enumerate(texts))
        benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
        marked = mark_leaks(docs, benchmark, WindowMatching(**matching_options))
        return [
            row.leaks
            for row in marked.select("doc_id", "leaks").orderBy("doc_id").collect()
        ]

    return collect_leaks


@pytest.mark.parametrize("size", [1, 14, 255])
def test_sliding_simhash_matches_bitwise_majority_per_window(size):
    features = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    features[300:600] = 2**64 - 1
    windows = np.lib.stride_tricks.sliding_window_view(features, size)
    bits = np.arange(64, dtype=np.uint64)
    majority_bits = (windows[:, :, None] >> bits & 1).sum(axis=1) * 2 > size
    assert (
        SlidingSimHash(features).fingerprints(size)
        == (majority_bits.astype(np.uint64) << bits).sum(axis=1)
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(6_000)
    ]
    queries = np.tile(indexed, 20) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_detects_items_of_varying_length_at_correct_offsets(
    leaks_in, monkeypatch, in_blocks
):
    if in_blocks:
        monkeypatch.setattr(leaks, "BLOCK_WORDS", 1_500)
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    items = [
        generate_text(("item", num_words), num_words)
        for num_words in (*range(5, 70), 256, 900)
    ]
    reformatted = [
        item.upper().replace(" ", ",\n") if i % 2 else item
        for i, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(i, i % 3 * 40)} {item} {generate_text(-i, i % 2 * 40)}"
        for i, item in enumerate(reformatted)
    ]
    starts = [text.index(item) for text, item in zip(texts, reformatted)]
    expected = [
        [(i, 1.0, start, start + len(item))]
        for i, (start, item) in enumerate(zip(starts, reformatted))
    ]
    assert leaks_in([*texts, generate_text("clean", 5_000)], items) == [*expected, []]


def test_detects_most_single_word_edits_and_ignores_half_items(leaks_in):
    items = [generate_text(("item", i), 35 + i % 25) for i in range(100)]
    edited = [
        f"{generate_text(i, 30)} {apply_random_edits(item, 1, i)} end"
        for i, item in enumerate(items)
    ]
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    leaks_by_doc = leaks_in(edited + halves, items)
    assert (
        sum(
            [leak.item_id for leak in doc_leaks] == [i]
            for i, doc_leaks in enumerate(leaks_by_doc[:100])
        )
        >= 90
    )
    assert not any(leaks_by_doc[100:])


def test_shared_template_is_not_flagged_as_leak(leaks_in):
    template = generate_text("template", 40)
    items = [f"{template} {generate_text(i, 8)}" for i in range(30)]
    assert [
        len(doc_leaks)
        for doc_leaks in leaks_in(
            [f"{template} {generate_text('other', 8)}", items[3]], items, radius=23
        )
    ] == [0, 1]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 20)
    benchmark = table(
        spark,
        [(5, item), (2, item), (3, None), (4, "too short"), (None, "la " * 9)],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (None, item),
        (4, item),
        (4, item),
    ]
    rows += [(5, "la " * 50_000), (6, f"{generate_text('long', 200_000)} {item}")]
    docs = with_colliding_columns(table(spark, rows), "leaks")
    marked = mark_leaks(docs, benchmark).selectExpr("doc_id", "explode(leaks.item_id)")
    assert collect_sorted_tuples(marked) == [
        (None, 2),
        (4, 2),
        (4, 2),
        (5, None),
        (6, 2),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id", "leaks") == [
        (doc_id, "mine") for doc_id in (1, 2, 3, 3)
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
