"""Idempotent row-level operations on stored tables.

Each accepts the `partitions` that may contain the affected rows, if the caller knows them. Otherwise
the table's key columns are scanned.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.operators.dedup import last_per_key
from routeloom.operators.joins import semi_join, anti_join
from routeloom.storage.scratch import Scratch
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import Table

Deduplicator = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]
DataFrameTransform = Callable[[DataFrame], DataFrame]


class Changes(NamedTuple):
    """The change set of a merge: the rows to add and the existing rows they replace."""

    added: DataFrame
    replaced: DataFrame
    # Keys that match all replaced rows and no other existing row.
    outdated: DataFrame
    # Partitions containing the replaced rows. Only these need to be rewritten.
    partitions: set[str]

    @classmethod
    def of(
        cls, table: Table, added: DataFrame, existing: DataFrame, *, exact: bool = False
    ) -> "Changes":
        """Build the change set for writing `added` to the table.

        `existing` must contain every stored row whose key is in `added` and, if `exact`, no others.
        """
        outdated_keys = (existing if exact else added).select(*table.spec.key)
        replaced = existing if exact else semi_join(existing, outdated_keys)
        return cls(
            added,
            replaced,
            outdated_keys,
            set() if table.is_empty() else table.partitions_of(replaced),
        )

    def apply_to(self, table: Table, marks: Marks | None = None) -> None:
        df = self.added
        if self.partitions:
            remaining = anti_join(table.read(self.partitions), self.outdated)
            df = df.unionByName(remaining, allowMissingColumns=True)
        table.rewrite(self.partitions, df, marks)


def upsert(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    *,
    keep: Deduplicator = last_per_key,
    partitions: Collection[str] | None = None,
    marks: Marks | None = None,
) -> None:
    """Upsert `df` on the table's key. For each key, `keep` selects one existing or incoming row by `order_by`.

    New keys are appended. Incoming rows that equal the existing row or are superseded by it are ignored.
    The result does not depend on the order in which rows arrive. `df` may include extra columns used
    only as tiebreakers.
    """
    if table.is_empty():
        table.rewrite((), keep(df, table.spec.key, order_by), marks)
        return
    with Scratch(df.sparkSession) as scratch:
        find_changes(
            table, df, order_by, scratch, keep=keep, partitions=partitions
        ).apply_to(table, marks)


def find_changes(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    scratch: Scratch,
    *,
    keep: Deduplicator = last_per_key,
    partitions: Collection[str] | None = None,
) -> Changes:
    """Compute the changes that `upsert` would apply to a non-empty table.

    Only rows whose key already exists are compared. All others are added as is.
    """
    key_columns, df = table.spec.key, scratch.keep(keep(df, table.spec.key, order_by))
    incoming_keys = df.select(*key_columns)
    candidate_partitions = (
        table.partitions_holding(incoming_keys, unique=True)
        if partitions is None
        else partitions
    )
    if not candidate_partitions:
        return Changes(df, table.read(()), incoming_keys, set())
    existing = scratch.keep(
        semi_join(table.read(candidate_partitions), incoming_keys, unique=True)
    )
    updates = semi_join(df, existing.select(*key_columns), unique=True)
    deduplicated = keep(
        updates.unionByName(existing, allowMissingColumns=True), key_columns, order_by
    )
    unchanged_keys = scratch.keep(
        semi_join(deduplicated, existing, unique=True).select(*key_columns)
    )
    added, replaced = (
        anti_join(side, unchanged_keys, unique=True) for side in (df, existing)
    )
    return Changes.of(table, added, replaced, exact=True)


def insert_missing(
    table: Table,
    source: DataFrame | DataFrameTransform,
    *,
    partitions: Collection[str] | None = None,
) -> None:
    """Insert the rows of `source` (one per key) whose key is not in the table. Existing rows are never updated.

    To avoid shuffling rows that are expanded from a much smaller table, pass a function instead. It
    receives the existing keys and must generate only the rows with new keys.
    """
    if callable(source):
        source = source(table.read(partitions).select(*table.spec.key))
    elif not table.is_empty():
        source = anti_join(source, table.read_keys(partitions))
    table.append(source)


def replace_matching(
    table: Table,
    outdated_keys: DataFrame,
    df: DataFrame,
    *,
    partitions: Collection[str] | None = None,
    marks: Marks | None = None,
    unique: bool = False,
) -> None:
    """Delete existing rows that match `outdated_keys` on all of its columns, and insert `df`.

    See `semi_join` for `unique`.
    """
    affected_partitions = (
        table.partitions_holding(outdated_keys, unique=unique)
        if partitions is None
        else partitions
    )
    if affected_partitions and not table.is_empty():
        remaining = anti_join(
            table.read(affected_partitions), outdated_keys, unique=unique
        )
        table.rewrite(
            affected_partitions,
            df.unionByName(remaining, allowMissingColumns=True),
            marks,
        )
    else:
        table.append(df, marks)


def find_existing_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the existing partitions that `df` maps to, for pruning when the key determines the partition."""
    partitions = table.partitions()
    return (
        partitions & table.partitions_of(df)
        if partitions and table.spec.partition
        else partitions
    )


def get_high_watermark(table: Table) -> Column | None:
    """Return the latest ingestion time as a literal for predicate pushdown, or None if the table is empty."""
    if table.is_empty():
        return None
    return F.timestamp_micros(
        F.lit(table.read().agg(F.unix_micros(F.max(table.spec.arrival))).first()[0])
    )
