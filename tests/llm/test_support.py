"""Test the utilities shared by the LLM operators."""

import random
import re
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeloom.llm.support import frames
from routeloom.llm.support.components import connected_components
from routeloom.llm.support.words import split_words
from tests.llm.support import reference_connected_components, table
from tests.support.comparing import collect_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.text("abAÉé中1 ,\n\0😀", max_size=12), max_size=5))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    words = split_words(texts)
    matches = [
        (text_index, match)
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"\w+", text)
    ]
    assert list(zip(words.texts, words.starts, words.ends)) == [
        (text_index, *match.span()) for text_index, match in matches
    ]
    for hashes, transform in (words.hashes, lambda word: word), (
        words.stems(2),
        lambda word: word[:2],
    ):
        pairs = {
            (word_hash, transform(match[0].lower()))
            for word_hash, (_, match) in zip(hashes, matches)
        }
        assert (
            len(pairs)
            == len({word_hash for word_hash, _ in pairs})
            == len({word for _, word in pairs})
        )


def test_word_hash_is_position_independent_in_long_text():
    words = ["first", *["again"] * 200_000, "x" * 1_200_000, "first"]
    hash_by_word = {word: split_words([word]).hashes[0] for word in set(words)}
    assert split_words([" ".join(words)]).hashes.tolist() == [
        hash_by_word[word] for word in words
    ]


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 3_000)),
        *(
            (rng.randrange(6_000, 6_400), rng.randrange(6_000, 6_400))
            for _ in range(250)
        ),
    ]
    edges = [(src, dst) for src, dst in edges if src != dst]
    components_df = connected_components(
        table(spark, [*edges, (9_000, 9_000), (9_001, None)], "a long, b long")
    )
    assert dict(collect_sorted_tuples(components_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_exclusive_prefix_sum_accumulates_across_partitions(spark):
    df = spark.range(5_000).withColumn("amount", F.col("id") % 7).repartition(5)
    prefix_sum_df = frames.with_exclusive_prefix_sum(
        df, "before", F.col("amount"), ["id"]
    )
    assert [
        prefix_sum
        for _, prefix_sum in collect_sorted_tuples(prefix_sum_df, "id", "before")
    ] == [0, *accumulate(n % 7 for n in range(4_999))]


def test_broadcasts_only_up_to_size_threshold(spark):
    df = spark.range(4)
    assert frames.broadcast_if_small(df, frames.BROADCAST_BYTES // 4) is not df
    assert frames.broadcast_if_small(df, frames.BROADCAST_BYTES // 4 + 1) is df
