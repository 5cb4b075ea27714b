"""Tests that table writes are atomic, rewrite only affected partitions and never delete data files."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from routeloom.schemas import DATE, INT, STRING, record
from routeloom.storage import merge
from routeloom.storage.scratch import Scratch
from routeloom.storage.warehouse import TimePartitioning, TableSpec
from tests.support.comparing import collect_sorted_tuples
from tests.support.failing import crashing_at

SCHEMA = record(key=STRING, revision=INT, day=DATE)
NOTES = TableSpec(
    "test", "notes", SCHEMA, key=("key",), partition=TimePartitioning("day")
)
COPIES = TableSpec("test", "copies", SCHEMA)


@pytest.fixture
def notes(spark):
    """Return a factory that builds a DataFrame from (key, revision, day of month) tuples."""

    def make_df(*rows):
        structs = (
            F.struct(F.lit(key), F.lit(revision), F.lit(date(2025, 1, day)))
            for key, revision, day in rows
        )
        return spark.tvf.inline(F.array(*structs)).toDF(*SCHEMA.names)

    return make_df


def read_revisions_by_key(table):
    return dict(collect_sorted_tuples(table.read(), "key", "revision"))


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert not warehouse.table(NOTES).exists()
    assert warehouse.read(NOTES).schema == SCHEMA
    with pytest.raises(FileNotFoundError):
        warehouse.read(TableSpec("test", "undeclared"))


def test_upsert_rewrites_only_partitions_with_updated_keys(warehouse, notes):
    table = warehouse.table(NOTES)
    merge.upsert(
        table, notes(("a", 2, 1), ("b", 2, 2), (None, 1, 2), ("c", 1, 3)), ["revision"]
    )
    original_folders = set(table.folders())
    merge.upsert(
        table, notes(("a", 3, 4), ("b", 1, 2), (None, 5, 2), ("d", 1, 3)), ["revision"]
    )
    assert read_revisions_by_key(table) == {"a": 3, "b": 2, "c": 1, "d": 1, None: 5}
    assert [folder[-10:] for folder in original_folders & set(table.folders())] == [
        "2025-01-03"
    ]
    assert "2025-01-01" not in table.partitions()


def test_find_changes_detects_only_new_keys_and_newer_revisions(
    spark, warehouse, notes
):
    table = warehouse.table(NOTES)
    table.append(notes(("wins", 1, 1), ("loses", 2, 2), ("equal", 1, 3), (None, 2, 4)))
    batch_df = notes(
        ("wins", 2, 5),
        ("wins", 2, 5),
        ("loses", 1, 5),
        ("equal", 1, 3),
        (None, 1, 5),
        ("", 1, 5),
    )
    with Scratch(spark) as scratch:
        changes = merge.find_changes(table, batch_df, ["revision"], scratch)
        assert collect_sorted_tuples(changes.added, "key", "revision") == [
            ("", 1),
            ("wins", 2),
        ]
        assert collect_sorted_tuples(changes.replaced, "key", "revision") == [
            ("wins", 1)
        ]
        assert changes.partitions == {"2025-01-01"}


def test_insert_missing_preserves_existing_rows(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes(("a", 1, 1)))
    for _ in range(2):
        merge.insert_missing(table, notes(("a", 2, 2), ("b", 2, 2)))
        assert read_revisions_by_key(table) == {"a": 1, "b": 2}
        assert table.version() == 2
    assert collect_sorted_tuples(table.written_since(1), "key") == [("b",)]


def test_rows_written_without_key_column_match_null_key_until_overwritten(
    warehouse, notes
):
    table = warehouse.table(NOTES)
    table.append(notes(("dropped", 1, 1)).drop("key"))
    for _ in range(2):
        merge.insert_missing(table, notes((None, 2, 1), ("", 2, 1)))
        assert collect_sorted_tuples(table.read(), "key", "revision") == [
            (None, 1),
            ("", 2),
        ]
    table.overwrite(notes(("a", 3, 1)))
    merge.insert_missing(table, notes((None, 4, 1), ("a", 4, 1)))
    assert collect_sorted_tuples(table.read(), "key", "revision") == [
        (None, 4),
        ("a", 3),
    ]


def test_replace_matching_also_removes_rows_without_a_replacement(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes(("a", 1, 1), ("b", 1, 1), ("c", 1, 1)))
    merge.replace_matching(
        table, notes(("a", 0, 1), ("b", 0, 1)).select("key"), notes(("a", 2, 2))
    )
    assert read_revisions_by_key(table) == {"a": 2, "c": 1}


def test_failed_write_leaves_table_unchanged(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes(("a", 1, 1), ("b", 0, 2)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(table.read().withColumn("revision", F.expr("6 div revision")))
    assert read_revisions_by_key(table) == {"a": 1, "b": 0}


def test_transaction_commits_atomically(warehouse, notes):
    def append_to_both_tables(key):
        with warehouse.transaction() as transaction:
            for spec in (NOTES, COPIES):
                transaction.table(spec).append(notes((key, 1, 1)))
                assert read_revisions_by_key(transaction.table(spec)) == {key: 1}
                assert warehouse.table(spec).is_empty()

    with crashing_at("_commits"):
        append_to_both_tables("lost")
    append_to_both_tables("kept")
    assert (
        read_revisions_by_key(warehouse.table(NOTES))
        == read_revisions_by_key(warehouse.table(COPIES))
        == {"kept": 1}
    )


def test_write_based_on_stale_read_fails(warehouse, notes):
    stale_table = warehouse.table(NOTES)
    updated_df = stale_table.read().union(notes(("slow", 1, 1)))
    warehouse.table(NOTES).append(notes(("fast", 1, 1)))
    with pytest.raises(FileExistsError):
        stale_table.overwrite(updated_df)
    assert read_revisions_by_key(warehouse.table(NOTES)) == {"fast": 1}


def test_write_conflict_aborts_entire_transaction(warehouse, notes):
    with pytest.raises(FileExistsError), warehouse.transaction() as transaction:
        for spec in (NOTES, COPIES):
            transaction.table(spec).append(notes(("slow", 1, 1)))
        warehouse.table(NOTES).append(notes(("fast", 1, 1)))
    assert read_revisions_by_key(warehouse.table(NOTES)) == {"fast": 1}
    assert not warehouse.table(COPIES).exists()


def test_old_data_stays_readable_and_is_listed_as_superseded(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes(("old", 1, 1)))
    snapshot_df, (old_folder,) = table.read(), table.folders()
    table.overwrite(notes(("new", 1, 1)))
    assert collect_sorted_tuples(snapshot_df, "key") == [("old",)]
    assert warehouse.superseded_folders() == [(warehouse.root / old_folder).uri]


def test_moved_table_data_is_not_listed_as_superseded(warehouse, notes):
    warehouse.table(NOTES).append(notes(("a", 1, 1)))
    warehouse.table(NOTES).move_to("elsewhere")
    (moved_table,) = warehouse.tables()
    assert (moved_table.spec.layer, read_revisions_by_key(moved_table)) == (
        "elsewhere",
        {"a": 1},
    )
    assert warehouse.superseded_folders() == []


def test_publish_text_does_not_overwrite_existing_file(warehouse):
    (warehouse.root / "marker").publish_text("first")
    with pytest.raises(FileExistsError):
        (warehouse.root / "marker").publish_text("second")
    assert (warehouse.root / "marker").read_text() == "first"


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch(spark) as other_scratch:
        with Scratch(spark) as scratch:
            assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.location.uri).parent == checkpoint_dir
        assert not scratch.location.exists()
        assert other_scratch.location.exists()
