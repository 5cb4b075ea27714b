"""Test near-duplicate clustering against a brute-force full alignment of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    loners,
    near_duplicate_classes,
    strays,
)
from routeloom.llm.near_duplicates.alignment import is_similar
from routeloom.llm.near_duplicates.sketches import (
    fold_bitmap,
    build_parity_bitmaps,
    with_occurrence_labels,
)
from routeloom.llm.support import frames
from tests.llm.support import (
    reference_connected_components,
    apply_random_edits,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support.comparing import collect_sorted_tuples

SYMBOLS = st.lists(st.integers(0, 4), min_size=1, max_size=25)


def reference_similarity(left: list, right: list) -> float:
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for j, right_symbol in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_symbol == right_symbol
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1] / (len(left) + len(right) - row[-1])


def reference_duplicate_clusters(texts: list[str]) -> dict[int, int]:
    kmers = [
        list(zip(*(text.lower().split()[shift:] for shift in range(5))))
        for text in texts
    ]
    kmer_counts = [Counter(text_kmers) for text_kmers in kmers]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 2 * (kmer_counts[a] & kmer_counts[b]).total() > len(kmers[a])
    )
    return reference_connected_components(
        range(len(texts)),
        (
            (a, b)
            for a, b in candidate_pairs
            if reference_similarity(kmers[a], kmers[b]) >= 0.8
        ),
    )


def build_labelled_kmers(*texts: str) -> tuple[np.ndarray, np.ndarray]:
    kmers, bounds = OrderMinHash().kmers(texts)
    return with_occurrence_labels(kmers, bounds), bounds


@settings(max_examples=600, deadline=None)
@given(SYMBOLS, SYMBOLS, st.sampled_from([0.25, 0.4, 0.5, 0.8, 1.0]))
def test_banded_alignment_matches_full_alignment(left, right, threshold):
    assert is_similar(np.array(left), np.array(right), threshold) == (
        reference_similarity(left, right) >= threshold
    )


@pytest.mark.parametrize(
    ("moved", "similar"), [(50, True), (700, True), (1_000, True), (1_001, False)]
)
def test_alignment_band_widens_for_moved_passages(moved, similar):
    sequence = np.arange(9_000)
    assert (
        is_similar(sequence, np.roll(sequence, moved), 0.8)
        == is_similar(np.roll(sequence, moved), sequence, 0.8)
        == similar
    )


@pytest.mark.parametrize("period", [7, 1_000_000])
def test_aligns_long_texts_with_repeated_kmers(period):
    rng = np.random.default_rng(period)
    sequence = np.where(rng.random(200_000) < 0.02, 0, np.arange(200_000) % period)
    left, right = (sequence[rng.random(len(sequence)) > 0.002] for _ in range(2))
    assert is_similar(left, right, 0.8)


def test_sketch_collision_rate_reflects_similarity_and_order():
    hasher = OrderMinHash(sketches=2_000)
    parts = [generate_text(seed, 60) for seed in range(8)]
    text = " ".join(parts)
    reordered_text = " ".join(parts[::-1])
    original, extended, reordered = hasher.sketch(
        *build_labelled_kmers(
            text, f"{text} {generate_text('more', 119)}", reordered_text
        )
    )
    assert (original == extended).mean() == pytest.approx(0.8**4, abs=0.04)
    assert (original == reordered).mean() < 0.01
    assert (hasher.sketch(*build_labelled_kmers(text))[0] == original).all()


def test_repeated_kmers_get_distinct_occurrence_labels():
    values, _ = build_labelled_kmers("la " * 10, "la " * 7)
    assert len(set(values[:6])) == 6
    assert list(values[6:]) == list(values[:3])


@pytest.mark.parametrize("words", [20, 260, 3_000])
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(words):
    for seed in range(20):
        values, bounds = build_labelled_kmers(
            generate_text(seed, words),
            apply_random_edits(generate_text(seed, words), 1 + seed, seed),
        )
        bitmaps, offsets = build_parity_bitmaps(values, bounds)
        left, right = (
            fold_bitmap(bitmap.tobytes(), min(np.diff(offsets)))
            for bitmap in np.split(bitmaps, offsets[1:2])
        )
        assert np.bitwise_count(left ^ right).sum() <= len(
            np.setxor1d(*np.split(values, bounds[1:2]))
        )


@pytest.mark.parametrize("crowded", [False, True])
def test_clusters_match_all_pairs_reference(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(strays, "BLOCK_TEXTS", 4)
        monkeypatch.setattr(loners, "PART_BYTES", 5_000)
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    edit_chain = [generate_text("drift", 70)]
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    texts = [
        *edit_chain,
        *(
            apply_random_edits(generate_text("popular", 100), seed % 5, seed)
            for seed in range(70)
        ),
        *(
            f"{generate_text('notice', 40)} {generate_text(seed, 1 + seed % 25)}"
            for seed in range(75)
        ),
        *(generate_text(seed, 30) for seed in range(100, 120)),
        *[generate_text("copied", 30)] * 60,
        *(" ".join([generate_text("refrain", 9)] * repeats) for repeats in (4, 9, 10)),
    ]
    random.Random(3).shuffle(texts)
    expected = reference_duplicate_clusters(texts)
    cluster_sizes = Counter(expected.values())
    actual = collect_sorted_tuples(
        near_duplicate_classes(table(spark, enumerate(texts)).repartition(3))
    )
    assert actual == [
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in expected.items()
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text("long", 150_000)
    base_text = generate_text("base", 84)
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Two  Words"), (5, "two words"), (6, "two other")],
        *[
            (7, "repeated row"),
            (7, "repeated row"),
            (None, "repeated row"),
            (None, "no id"),
            (7, "same id"),
        ],
        *[(8, long_text), (9, apply_random_edits(long_text, 1_500, 1))],
        *[
            (10, base_text),
            (11, f"{base_text} {generate_text('a', 20)}"),
            (12, f"{generate_text('b', 21)} {base_text}"),
        ],
    ]
    docs = with_colliding_columns(table(spark, rows), "class_id", "is_first")
    assert collect_sorted_tuples(near_duplicate_classes(docs)) == [
        *[
            (None, None, 1),
            (None, 7, 3),
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            (4, 4, 2),
            (5, 4, 2),
            (6, 6, 1),
        ],
        *[
            (7, 7, 1),
            (7, 7, 3),
            (7, 7, 3),
            (8, 8, 2),
            (9, 8, 2),
            (10, 10, 2),
            (11, 10, 2),
            (12, 12, 1),
        ],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "class_id") == [
        (doc_id, "mine") for doc_id in (None, 1, 4, 6, 7, 7, 8, 10, 12)
    ]
