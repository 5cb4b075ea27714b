"""Test the named queries and the corpus pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from routeloom.llm import queries
from routeloom.llm.support.frames import stored
from routeloom.storage.location import Location
from tests.llm.support import (
    SYLLABLES,
    apply_random_edits,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.llm.test_packing import unpack_and_validate
from tests.llm.test_personal_data import reference_identifiers
from tests.llm.test_repeats import reference_remove_repeats
from tests.support.comparing import collect_sorted_tuples, collect_column

LEADING_COLUMNS = {
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.duplicate_classes: "doc_id:bigint,class_id:bigint,class_size:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.packed_sequences: "shard:int,sequence:bigint",
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.balanced_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    corpus_pipeline.run: "shard:int,sequence:bigint",
}


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, sample, tmp_path, query
):
    for name in ("documents", "pages", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result = query(spark, str(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert result.collect() == []


def test_source_mix_upsamples_corpus_by_50_percent(spark, sample, documents):
    _, sizes, sampled_sizes = zip(
        *collect_sorted_tuples(
            queries.source_mix(spark, sample), "doc_id", "size", "taken"
        )
    )
    assert list(sizes) == [len(row["text"].encode().split()) for row in documents]
    assert all(
        sampled_size in (0, size, 2 * size)
        for size, sampled_size in zip(sizes, sampled_sizes)
    )
    assert sum(sampled_sizes) == pytest.approx(1.5 * sum(sizes), rel=0.05)


def test_predicts_language_of_held_out_documents_without_label_leakage(
    spark, sample, documents, tmp_path
):
    predictions = collect_sorted_tuples(queries.language_predictions(spark, sample))
    assert [row[1] for row in predictions] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in documents
    ]
    is_correct = [
        lang_pred == row["lang"]
        for (_, held_out, lang_pred, *_), row in zip(predictions, documents)
        if held_out
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)

    held_out_ids = {doc_id for doc_id, held_out, *_ in predictions if held_out}
    mislabelled = [
        (
            row["doc_id"],
            row["text"],
            "xx" if row["doc_id"] in held_out_ids else row["lang"],
        )
        for row in documents
    ]
    table(spark, mislabelled, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_sorted_tuples(queries.language_predictions(spark, str(tmp_path)))
        == predictions
    )


def test_flags_only_documents_containing_benchmark_items_as_contaminated(
    spark, sample, documents
):
    items = [
        " ".join(item.split())
        for item in pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = [
        (row["doc_id"],)
        for row in documents
        if any(item in " ".join(row["text"].split()) for item in items)
    ]
    assert expected
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, sample).filter("contaminated"), "doc_id"
        )
        == expected
    )


def test_personal_data_spans_hashes_identifiers_in_order_and_adds_terms(
    spark, sample, documents
):
    actual = queries.personal_data_spans(spark, sample).orderBy("doc_id").collect()
    for row, document in zip(actual, documents, strict=True):
        identifiers = sorted(
            reference_identifiers(document["text"]), key=lambda span: span[0]
        )
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in identifiers]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert [
            span for span in row.spans.split(",") if not span.startswith("term:")
        ] == (expected_spans or [""])
    assert any(row.n_term for row in actual)


def test_repeated_passages_match_reference_on_sample_data(spark, sample, documents):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes),
        )
        for row, (spans, kept_bytes) in zip(
            documents, reference_remove_repeats([row["text"] for row in documents])
        )
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, sample)) == expected


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    languages = list(SYLLABLES)
    valid_rows = [
        (n, generate_text(n, 120, languages[n % 3]), languages[n % 3], "ab"[n % 2])
        for n in range(90)
    ]
    invalid_rows_by_stage = {
        "language_id": [(100, None, "en", "a"), (101, "12 34", None, None)],
        "near_dedup": [
            (102, valid_rows[0][1], "en", "b"),
            (103, apply_random_edits(valid_rows[3][1], 1, 0), None, "a"),
        ],
        "decontamination": [
            (104, f"{generate_text(104, 200)} {benchmark_text}", "en", "a")
        ],
    }
    rows = [
        *valid_rows,
        *(row for stage_rows in invalid_rows_by_stage.values() for row in stage_rows),
    ]
    docs = with_colliding_columns(
        table(spark, rows, "doc_id long, text string, lang string, source string"),
        "copy",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, str(tmp_path)))
        assert output_df.columns == docs.columns
        dropped_ids = set(collect_column(docs, "doc_id")) - set(
            collect_column(output_df, "doc_id")
        )
        assert dropped_ids == {row[0] for row in invalid_rows_by_stage.get(name, [])}
        docs = output_df
    # With 3:1 weights, the first source's target exceeds its size, so it is sampled twice and the second about once.
    copies_by_doc_id = Counter(collect_column(docs, "doc_id"))
    assert {copies_by_doc_id[doc_id] for doc_id in range(0, 90, 2)} == {2}
    assert (
        Counter(
            doc_id
            for doc_id, _ in unpack_and_validate(
                corpus_pipeline.run(spark, str(tmp_path)).toArrow()
            )
        )
        == copies_by_doc_id
    )


def test_pipeline_deletes_only_intermediate_outputs(spark, tmp_path, monkeypatch):
    table(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents.parquet")
    input_files = []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass_on", passthrough_stage)] * 3)
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == [
        (1, "text")
    ]
    assert [file.exists() for file in input_files] == [True, False, False]
