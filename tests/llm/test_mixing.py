"""Tests for mixing sources according to target weights."""

import pytest
from pyspark.sql import functions as F

from routeloom.llm import mixing
from routeloom.llm.queries import mix_targets
from routeloom.llm.support import frames
from tests.llm.support import generate_text, table, with_colliding_columns
from tests.support.comparing import collect_sorted_tuples, collect_column

DOCS_SCHEMA = "doc_id long, text string, source string"
TARGETS_SCHEMA = "source string, source_size long, target double, rate double"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [
        None,
        "",
        " \t\r\n",
        "a\x0bb\x0cc",
        "a\xa0b\u2003c\x1cd",
        "word " * 300_000,
    ]
    word_counts = table(spark, enumerate(texts)).withColumn(
        "words", mixing.word_count()
    )
    assert collect_column(word_counts, "words") == [0, 0, 0, 3, 1, 300_000]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = table(
        spark, [(name,) for name in (None, "😀", "\uff5e", "a", "B")], "source string"
    )
    weights = dict(
        collect_sorted_tuples(mixing.with_cyclic_weights(sources, (3, 1, 2)))
    )
    assert weights == {"B": 3, "a": 1, "\uff5e": 2, "😀": 3, None: 1}


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([100, 100], [3, 2], [180, 120]),
        # Redistributing the first source's excess pushes the second over its cap.
        ([10, 60, 130], [3, 2, 1], [20, 120, 160]),
        ([0, 100, 100], [1, None, 1], [0, 0, 200]),
        ([0], [1], [0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, sizes, weights, targets):
    sources = table(
        spark,
        zip("abc", sizes, weights),
        "source string, source_size long, weight double",
    )
    assert collect_column(
        mixing.compute_source_targets(sources).orderBy("source"), "target"
    ) == pytest.approx(targets)


def test_mix_approximates_targets_regardless_of_data_layout_and_join_strategy(
    spark, monkeypatch
):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 5 + doc_id % 9),
            [None, "a", "b", "b", "b"][doc_id % 5],
        )
        for doc_id in range(6_000)
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    targets = mix_targets(docs)
    mixed = mixing.mix_sources(docs, targets)
    words_by_source = dict(
        collect_sorted_tuples(mixed.groupBy("source").agg(F.sum(mixing.word_count())))
    )
    assert words_by_source == pytest.approx(
        dict(collect_sorted_tuples(targets, "source", "target")), rel=0.03
    )
    assert set(collect_column(mixed, "copy")) == {0, 1}

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    repartitioned_mix = mixing.mix_sources(
        table(spark, rows[::-1], DOCS_SCHEMA).repartition(7), targets
    )
    assert collect_sorted_tuples(
        repartitioned_mix, "doc_id", "copy"
    ) == collect_sorted_tuples(mixed, "doc_id", "copy")
    assert collect_sorted_tuples(
        mixing.mix_sources(docs, targets, seed=1), "doc_id", "copy"
    ) != collect_sorted_tuples(mixed, "doc_id", "copy")


def test_mixing_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, "c", "unplanned"),
    ]
    docs = with_colliding_columns(table(spark, rows, DOCS_SCHEMA), "copy", "target")
    targets = table(spark, [(None, 0, 0, 1), ("x", 4, 8, 2)], TARGETS_SCHEMA)
    mixed = mixing.resample(docs, targets)
    assert mixed.columns == docs.columns
    assert collect_sorted_tuples(mixed, "doc_id", "copy") == [
        (None, "mine"),
        (1, "mine"),
        *[(2, "mine")] * 4,
    ]
    assert (3, None) in collect_sorted_tuples(
        mixing.mix_sources(docs, targets, keep_unused=True), "doc_id", "copy"
    )


def test_plan_uses_broadcast_join_without_python_udfs_or_shuffle(
    spark, sample_data, capsys
):
    docs = spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    mixing.mix_sources(docs, mix_targets(docs)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
