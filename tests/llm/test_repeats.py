"""Test repeated-passage removal against a brute-force sliding-window reference."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.llm.repeats import passages, remove_repeats
from routeloom.llm.repeats.suffix_sort import BASES, sort_suffixes
from tests.llm.support import generate_text, table, with_colliding_columns


def reference_remove_repeats(
    texts: list[str], window: int = 100
) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), []
    for text in map(str.encode, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(text[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", repeat_mask)], kept_bytes)
        )
    return results


def run_remove_repeats(docs, **options) -> list[tuple]:
    return [
        tuple(row)
        for row in remove_repeats(docs, **options)
        .orderBy("doc_id")
        .select("removed", "kept")
        .collect()
    ]


def sort_by_hashes(
    rows: list[tuple[int, bytes]], bases=BASES
) -> tuple[list, list[int]]:
    matrix = np.array([list(suffix.ljust(12, b"\0")) for _, suffix in rows], np.uint8)
    lengths, groups = np.array([(len(suffix), group) for group, suffix in rows]).T
    order, lcp = sort_suffixes(matrix, lengths, groups, bases)
    return [rows[i] for i in order], lcp.tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.text("\0a", max_size=12).map(str.encode)),
        min_size=1,
        max_size=90,
    )
)
def test_suffix_sort_orders_each_group_and_returns_lcp_array(rows):
    expected = sorted(rows)
    expected_lcp = [
        len(commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(expected, expected[1:])
    ]
    assert sort_by_hashes(sorted(rows, key=lambda row: row[0])) == (
        expected,
        [-1, *expected_lcp],
    )


def test_suffix_sort_detects_hash_collision_and_retries():
    # With base 1, a prefix hashes to the sum of its bytes, so "ab" and "ba" collide.
    rows = [(0, b"baxxxxxxa"), (0, b"abxxxxxxb")]
    with pytest.raises(ArithmeticError):
        sort_by_hashes(rows, bases=[1])
    assert sort_by_hashes(rows, bases=[1, *BASES]) == (rows[::-1], [-1, 0])


@pytest.mark.parametrize(
    ("window", "group_pieces"), [(100, 4_096), (100, 4), (16, 8), (250, 8)]
)
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, window, group_pieces):
    monkeypatch.setattr(passages, "GROUP_PIECES", group_pieces)
    monkeypatch.setattr(passages, "SORTED_TOGETHER", 40 * group_pieces)
    rng = random.Random(window)
    shared_text = generate_text("shared", 150, "fr")

    def sample_excerpt() -> str:
        start = rng.randrange(300)
        return shared_text[start : start + rng.randrange(3 * window)]

    texts = [
        f"{generate_text(seed, 9)}{sample_excerpt()}{generate_text(-seed, 3)}{sample_excerpt()}"
        for seed in range(90)
    ]
    texts += [shared_text] * 30 + [
        "ab" * 400,
        "a" * 700,
        "".join(rng.choices("ab", [40, 1], k=2_000)),
    ]
    rng.shuffle(texts)
    assert run_remove_repeats(
        table(spark, enumerate(texts)).repartition(3), min_bytes=window
    ) == reference_remove_repeats(texts, window)


def test_repeat_requires_full_window_within_one_document(spark):
    text = generate_text("text", 80)
    texts = [text[:60], text[60:120], text[:120], f"<{text[:99]}>", f"[{text[:100]}]"]
    assert [
        removed for removed, _ in run_remove_repeats(table(spark, enumerate(texts)))
    ] == [[], [], [], [], [(1, 101)]]


def test_detects_repeats_across_slice_boundaries_in_long_texts(spark):
    long_text = generate_text("long", 90_000)
    texts = [
        long_text,
        long_text[passages.SLICE_BYTES - 50 :][:100],
        f"new {long_text[200_000:]}",
    ]
    assert run_remove_repeats(
        table(spark, enumerate(texts))
    ) == reference_remove_repeats(texts)


def test_handles_edge_case_rows(spark):
    text = generate_text("a", 50)
    other_text = generate_text("b", 50)
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, f"{other_text}!"),
        (4, f"{other_text}?"),
    ]
    results = run_remove_repeats(
        with_colliding_columns(table(spark, rows), "kept", "origin", "piece")
    )
    assert results[:5] == [
        ([(0, len(text))], b""),
        ([], b""),
        ([], b""),
        *[([], text.encode())] * 2,
    ]
    assert sorted(removed for removed, _ in results[5:]) == [[], [(0, len(other_text))]]
