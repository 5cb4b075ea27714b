"""Test sequence packing against a naive best-fit reference and by round-tripping the output."""

import base64
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.llm.packing import (
    Vocabulary,
    as_matrices,
    pack_documents,
    read_vocabulary,
    write_packed,
)
from routeloom.llm.packing.best_fit import best_fit_decreasing
from routeloom.llm.packing.tokenizing import SPLIT_PATTERN, load_encoder
from tests.llm.support import generate_text, table, with_colliding_columns
from tests.support.comparing import collect_sorted_tuples, collect_column

RANKS = "byte_bpe_50k.tiktoken"
JSON = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ranks() -> Vocabulary:
    return Vocabulary(".tiktoken", vocabulary_file(RANKS).read_bytes())


@pytest.fixture(scope="module")
def plain(ranks) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.content.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )


def unpack_and_validate(packed: pa.Table) -> list[tuple[int | None, list[int]]]:
    """Validate each row's position IDs and padding, then return each document's ID and tokens."""
    chunks_by_doc = defaultdict(dict)
    for row, token_ids, positions in zip(packed.to_pylist(), *as_matrices(packed)):
        bounds = row["cu_seqlens"]
        expected_positions = [
            position for length in np.diff(bounds) for position in range(length)
        ]
        assert positions.tolist() == expected_positions + [0] * (
            row["length"] - bounds[-1]
        )
        segments = zip(
            row["doc_ids"], row["doc_numbers"], row["doc_offsets"], bounds, bounds[1:]
        )
        for doc_id, doc_number, offset, start, end in segments:
            assert offset % row["length"] == 0
            chunks_by_doc[doc_id, row["shard"], doc_number][offset] = token_ids[
                start:end
            ].tolist()
    return [
        (key[0], [token for offset in sorted(chunks) for token in chunks[offset]])
        for key, chunks in chunks_by_doc.items()
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_tree_based_best_fit_matches_linear_scan(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + size,
        ]
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.text("  \n\t\xa0\u2003\x1c\x85\x7f'sldé1.中😀", max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(ranks, plain, texts):
    token_ids, bounds = load_encoder(ranks).encode(pa.array(texts).cast(pa.binary()))
    assert [tokens.tolist() for tokens in np.split(token_ids, bounds[1:-1])] == [
        plain.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("name", [RANKS, JSON, PIECES])
def test_written_matrices_decode_to_original_texts(spark, plain, tmp_path, name):
    path = str(vocabulary_file(name))
    decoders = {
        RANKS: lambda: (plain, 50_256),
        JSON: lambda: (tokenizers.Tokenizer.from_file(path), 50_256),
        PIECES: lambda: (sentencepiece.SentencePieceProcessor(model_file=path), 2),
    }
    decoder, eos_id = decoders[name]()
    rows = [(doc_id, generate_text(doc_id, doc_id % 40, "fr")) for doc_id in range(300)]
    rows += [
        (None, "no id"),
        (1_000, None),
        (7, "twice"),
        (7, "twice"),
        (8, "<|endoftext|> </s>"),
    ]
    rows += [(9, generate_text(9, 30_000))]
    docs = with_colliding_columns(table(spark, rows), "shard", "length")
    write_packed(
        pack_documents(docs, read_vocabulary(spark, path), length=64),
        str(tmp_path / "packed"),
    )

    packed = pq.read_table(tmp_path / "packed")
    documents = unpack_and_validate(packed)
    assert all(tokens.index(eos_id) == len(tokens) - 1 for _, tokens in documents)
    decoded_texts = Counter(
        (doc_id, decoder.decode(tokens[:-1])) for doc_id, tokens in documents
    )
    assert decoded_texts == Counter((doc_id, text or "") for doc_id, text in rows)
    assert sum(len(tokens) for _, tokens in documents) > 0.99 * 64 * len(packed)


def test_encodes_very_long_character_runs_losslessly(ranks, plain):
    text = "a" * 1_200_000 + " " * 1_200_000 + "b"
    token_ids, _ = load_encoder(ranks).encode(pa.array([text.encode()]))
    assert plain.decode(token_ids.tolist()) == text


def test_packing_balances_duplicate_rows_across_shards_and_is_deterministic(
    spark, ranks
):
    docs = table(
        spark,
        [(1, generate_text(1, 50))] * 400
        + [(doc_id, generate_text(doc_id, 50)) for doc_id in range(2, 402)],
    )
    packed = pack_documents(docs, ranks, length=512, shard_bytes=40_000)
    segments = packed.selectExpr("shard", "explode(doc_ids) AS doc_id")
    copies_per_shard = collect_column(
        segments.filter("doc_id = 1").groupBy("shard").count(), "count"
    )
    assert len(copies_per_shard) > 4
    assert sum(copies_per_shard) == 400
    assert max(copies_per_shard) < 1.25 * min(copies_per_shard)
    assert collect_sorted_tuples(
        pack_documents(docs, ranks, length=512, shard_bytes=40_000)
    ) == collect_sorted_tuples(packed)
