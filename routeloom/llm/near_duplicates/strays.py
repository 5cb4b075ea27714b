"""Second-pass edge search over buckets that still span multiple connected components.

Any edge that could merge two components has a stray endpoint: a bucket member outside its leader's
component. Each bucket's strays are hashed into blocks, and its other members into subsequent blocks.
A tile pairs a block of strays with itself or a later block, so a task never holds more than two
blocks in memory. Candidate pairs are never emitted: a bitmap prefilter identifies the texts each
tile needs, then an alignment pass compares them and yields only edges that merge components.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.near_duplicates.alignment import allowed_edits, is_similar
from routeloom.llm.near_duplicates.corpus import EDGE_SCHEMA, SketchedCorpus
from routeloom.llm.near_duplicates.loners import find_isolated_nodes
from routeloom.llm.near_duplicates.sketches import OrderMinHash, fold_bitmap
from routeloom.llm.support.batches import iter_batches, map_batches, runs
from routeloom.llm.support.frames import broadcast_if_small
from routeloom.session import get_shuffle_partitions

# Target number of texts per block. A text counts as one extra for every `_LONG_TEXT_THRESHOLD` k-mers.
BLOCK_TEXTS = 512

_LONG_TEXT_THRESHOLD = 2048
_TILE_KEYS = ["bucket", "low", "high"]
_TILE_SCHEMA = "bucket long, low long, high long, length long, node long, component long, block long, bitmap binary"


def find_remaining_edges(
    corpus: SketchedCorpus, members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return edges that merge the same components as aligning all pairs in every bucket would."""
    components_df = broadcast_if_small(components_df, 48)
    for join_key in ("leader", "node"):
        members_df = members_df.join(
            components_df.toDF(join_key, f"{join_key}_class"), join_key, "left"
        )
    component = F.coalesce("node_class", "node")
    is_stray = component != F.coalesce("leader_class", "leader")
    members_df = members_df.select(
        "bucket", "node", component.alias("component"), is_stray.alias("stray")
    )
    members_df = corpus.keep(members_df.join(corpus.bitmaps(), "node"))

    buckets_df = corpus.keep(_filter_unresolved_buckets(members_df))
    large_buckets_df = buckets_df.filter("stray_blocks > 1").select(
        "bucket", F.lit(True).alias("crowded")
    )
    if not large_buckets_df.isEmpty():
        large_buckets_df = broadcast_if_small(large_buckets_df, 32)
        isolated_df = find_isolated_nodes(
            corpus, members_df.join(large_buckets_df, "bucket")
        ).withColumn("loner", F.lit(True))
        flagged_df = members_df.join(large_buckets_df, "bucket", "left").join(
            broadcast_if_small(isolated_df, 32), "node", "left"
        )
        members_df = flagged_df.filter("crowded IS NULL OR loner IS NULL").select(
            members_df.columns
        )
        buckets_df = corpus.keep(_filter_unresolved_buckets(members_df))

    tiles_df = _partition_by_tile(
        _assign_tiles(members_df.join(broadcast_if_small(buckets_df, 64), "bucket"))
    )
    candidates_df = corpus.keep(
        map_batches(tiles_df, _needed_texts, _TILE_SCHEMA, corpus.method.threshold)
    )
    with_texts_df = candidates_df.join(
        corpus.keep(corpus.texts_of(candidates_df)), "node"
    ).select(*candidates_df.columns, "text")
    return map_batches(
        _partition_by_tile(with_texts_df), _joining_links, EDGE_SCHEMA, corpus.method
    )


def _filter_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(condition.cast("int") * (1 + F.col("length") / _LONG_TEXT_THRESHOLD))
            / BLOCK_TEXTS
        )

    buckets_df = members_df.groupBy("bucket").agg(
        count_blocks(F.col("stray")).alias("stray_blocks"),
        count_blocks(~F.col("stray")).alias("other_blocks"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    return buckets_df.filter("is_open").drop("is_open")


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    node_hash = F.xxhash64("node")
    stray_blocks = F.col("stray_blocks")
    is_stray = F.col("stray")
    block = F.when(is_stray, F.pmod(node_hash, stray_blocks)).otherwise(
        stray_blocks + F.pmod(node_hash, "other_blocks")
    )
    num_partner_blocks = stray_blocks + F.when(
        is_stray, F.col("other_blocks")
    ).otherwise(0)
    return (
        members_df.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*_TILE_KEYS, "length", "node", "component", "block", "bitmap")
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "length", "node")


class _Tile:
    """The rows of a single tile, sorted by text length."""

    def __init__(self, rows: list[tuple]):
        self.rows = rows
        self._bitmaps = [row[7] for row in rows]
        _, low, high, self._lengths, self.nodes, self._components, blocks = np.array(
            [row[:7] for row in rows]
        ).T
        self._sides = self.nodes if low[0] == high[0] else blocks

    def possible_partners(self, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with the indices of later rows that pass the length and bitmap filters.

        Candidates must be in a different component and, in a two-block tile, in the other block.
        They are sorted by bitmap Hamming distance, so the most likely match comes first.
        """
        lengths, bitmaps = self._lengths, self._bitmaps
        upper_bounds = np.searchsorted(
            lengths, lengths / threshold + 1e-9, side="right"
        )
        for start, end in runs(np.array([len(bitmap) for bitmap in bitmaps])):
            # Store one bitmap per column so that NumPy's inner loops run over the longer axis.
            words = np.stack(
                [
                    fold_bitmap(bitmap, len(bitmaps[start]))
                    for bitmap in bitmaps[start : upper_bounds[end - 1]]
                ],
                axis=1,
            )
            for row in range(start, end):
                candidates = np.arange(row + 1, upper_bounds[row])
                candidates = candidates[
                    self.are_apart(row, candidates)
                    & (self._sides[candidates] != self._sides[row])
                ]
                xor_words = (
                    words.take(candidates - start, axis=1) ^ words[:, row - start, None]
                )
                distances = np.bitwise_count(xor_words).sum(axis=0, dtype=np.int32)
                within_limit = distances <= allowed_edits(
                    lengths[candidates] + lengths[row], threshold
                )
                if within_limit.any():
                    yield row, candidates[within_limit][
                        np.argsort(distances[within_limit], kind="stable")
                    ]

    def are_apart(self, row: int, other_rows: np.ndarray | int) -> np.ndarray:
        return self._components[other_rows] != self._components[row]

    def join(self, row: int, other: int) -> None:
        self._components[self._components == self._components[other]] = (
            self._components[row]
        )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return (
        _Tile(list(tile_rows)) for _, tile_rows in groupby(rows, itemgetter(0, 1, 2))
    )


def _needed_texts(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[list]:
    def iter_required_rows(tile: _Tile) -> Iterator[tuple]:
        is_required = np.zeros(len(tile.rows), bool)
        for row, candidates in tile.possible_partners(threshold):
            is_required[row] = is_required[candidates] = True
        return (tile.rows[row] for row in np.flatnonzero(is_required))

    return iter_batches(
        row for tile in _iter_tiles(batches) for row in iter_required_rows(tile)
    )


def _joining_links(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[list]:
    def iter_tile_edges(tile: _Tile) -> Iterator[tuple[int, int]]:
        sequences = [
            method.sequences([row[-1].decode(errors="replace")])[0] for row in tile.rows
        ]
        for row, candidates in tile.possible_partners(method.threshold):
            while len(candidates := candidates[tile.are_apart(row, candidates)]):
                other, candidates = candidates[0], candidates[1:]
                if is_similar(sequences[row], sequences[other], method.threshold):
                    tile.join(row, other)
                    yield tile.nodes[row], tile.nodes[other]

    return iter_batches(
        edge for tile in _iter_tiles(batches) for edge in iter_tile_edges(tile)
    )
