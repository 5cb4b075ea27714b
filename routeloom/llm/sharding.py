"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. In each step, every document proposes a move to the shard
with most of its neighbours, and moves are accepted as far as shard capacity allows (after Ugander
and Backstrom, 2013). Unlinked documents are then assigned to balance the shard sizes.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from routeloom.llm.support.frames import (
    create_local_dataframe,
    stored,
    text_bytes,
    text_digest,
    total,
    with_exclusive_prefix_sum,
)

# Move quotas are computed from a table of shard-to-shard flows, which grows quadratically with the shard count.
MAX_SHARDS = 256
_MAX_MOVE_GROUPS = 1 << 14
_GAIN_LEVELS = 4
_MOVE_GROUP_KEY = ["shard", "goal", "gain", "lot", "has_turn"]


def assign_shards(
    docs: DataFrame,
    num_shards: int = 8,
    links: DataFrame | None = None,
    slack: float = 0.01,
    max_steps: int = 10,
) -> DataFrame:
    """Assign each row of `docs` to a shard, returning `doc_id`, `digest`, `size`, `text_crc32`, `shard` and `slot`.

    Documents are linked if their texts are identical or their ids are paired in the two columns of `links`.
    `size` is the text length in bytes plus one. No move fills a shard beyond 1 + `slack` times the mean,
    so larger groups are split. Apart from the slack, shards differ from the mean by about one document.
    `slot` is the zero-based position within a shard, in a deterministic pseudorandom order.

    Null texts are treated as empty. Rows with null or duplicate ids, and duplicate rows, each get their own
    slot. Links to unknown or null ids are ignored; a link to a duplicate id resolves to one of its rows.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    nodes = _build_nodes(docs)
    edges = _build_edges(nodes, links)
    net_in_degrees = stored(edges.groupBy("node").agg(F.sum("pull").alias("pull")))
    linked = stored(
        nodes.join(net_in_degrees, "node").select("node", "size", "draw", "pull")
    )
    total_bytes = total(nodes, "size")
    linked_bytes = total(linked, "size")

    assignments = stored(
        _assign_by_byte_share(linked, [linked_bytes / num_shards] * num_shards)
    )
    loads = dict.fromkeys(range(num_shards), 0) | dict(
        assignments.groupBy("shard").sum("size").collect()
    )
    capacity = (1 + slack) * total_bytes / num_shards
    for step in range(max_steps):
        proposals = stored(_propose_moves(assignments, edges, num_shards, step))
        move_groups = (
            proposals.filter("gain > 0")
            .groupBy(_MOVE_GROUP_KEY)
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        if not _select_moves_within_capacity(move_groups, loads, capacity)[0]:
            break
        accepted, loads = _select_moves_within_capacity(
            [group for group in move_groups if group.has_turn], loads, capacity
        )
        assignments = _apply_moves(proposals, accepted).select(assignments.columns)

    unlinked = _assign_by_byte_share(
        nodes.join(net_in_degrees, "node", "left_anti"),
        _compute_fill_bytes(list(loads.values()), total_bytes),
    )
    all_assignments = nodes.join(
        assignments.select("node", "shard"), "node"
    ).unionByName(unlinked)
    return _with_slots(stored(all_assignments), num_shards).select(
        "doc_id", "digest", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write `slot`, `doc_id` and `text` to a new Parquet directory partitioned by shard. Files hold consecutive slots."""
    texts = docs.select(
        F.struct("doc_id", text_digest().alias("digest")).alias("key"), "text"
    ).dropDuplicates(["key"])
    joined = assignments.withColumn("key", F.struct("doc_id", "digest")).join(
        texts, "key"
    )
    joined.select("shard", "slot", "doc_id", "text").orderBy(
        "shard", "slot"
    ).write.parquet(output_dir, partitionBy="shard")


def _build_nodes(docs: DataFrame) -> DataFrame:
    """Build one node per input row.

    `node` is only a surrogate key. All decisions use the `draw` hash, which is independent of input partitioning.
    """
    doc_stats = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    hashed = doc_stats.withColumn("draw", F.xxhash64("doc_id", "digest"))
    return stored(hashed.withColumn("node", F.monotonically_increasing_id()))


def _build_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build edges in both directions, linking duplicate texts to one canonical node.

    `pull` is 1 at a link's target and -1 at its source.
    """
    first_node = F.min(F.struct("draw", "node")).node
    canonical = stored(
        nodes.groupBy("digest")
        .agg(first_node.alias("target"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    pairs = nodes.join(canonical, "digest").select("node", "target")
    if links is not None:
        node_lookup = stored(nodes.groupBy("doc_id").agg(first_node))
        explicit_links = links.toDF("one", "other").join(
            node_lookup.toDF("one", "node"), "one"
        )
        pairs = pairs.union(
            explicit_links.join(node_lookup.toDF("other", "target"), "other").select(
                "node", "target"
            )
        ).distinct()
    bidirectional = F.stack(
        F.lit(2), "node", "target", F.lit(-1), "target", "node", F.lit(1)
    )
    return stored(
        pairs.filter("node != target").select(
            bidirectional.alias("node", "neighbour", "pull")
        )
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, num_shards: int, step: int
) -> DataFrame:
    """Add `goal`, the shard with most of a node's neighbours, and `gain`, the capped reduction in cut edges."""
    neighbour_shards = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("goal")
    )
    votes = edges.join(neighbour_shards, "neighbour").groupBy("node", "goal").count()
    votes_by_node = votes.groupBy("node").agg(
        F.collect_list(F.struct("goal", "count")).alias("votes")
    )

    def vote_sort_key(vote: Column) -> Column:
        return F.struct(
            vote["count"].alias("count"),
            F.xxhash64("draw", vote.goal),
            vote.goal.alias("goal"),
        )

    best = F.array_max(F.transform("votes", vote_sort_key))
    current_shard_votes = F.coalesce(
        F.try_element_at(F.map_from_entries("votes"), F.col("shard")), F.lit(0)
    )
    # Neighbours moving simultaneously would just swap shards. To avoid this, pin the link targets
    # in the first step and a random half of the nodes in each later step.
    is_eligible = (
        F.col("pull") < 0
        if step == 0
        else F.xxhash64("draw", F.lit(step), F.lit("turn")) < 0
    )
    bucket = F.pmod(
        "draw", F.lit(max(_MAX_MOVE_GROUPS // (_GAIN_LEVELS * num_shards**2), 1))
    )
    gain = F.least(best["count"] - current_shard_votes, F.lit(_GAIN_LEVELS))
    proposal_cols = {
        "goal": best.goal,
        "gain": gain,
        "lot": bucket,
        "has_turn": is_eligible,
    }
    return (
        assignments.join(votes_by_node, "node").withColumns(proposal_cols).drop("votes")
    )


def _select_moves_within_capacity(
    move_groups: Sequence[Row], loads: dict[int, int], capacity: float
) -> tuple[list[Row], dict[int, int]]:
    """Return the accepted move groups and the resulting shard loads.

    All moves are accepted initially, so that outgoing documents free up capacity. Overloaded shards
    then reject incoming moves, lowest gain first.
    """
    new_loads = dict(loads)
    incoming = defaultdict(list)
    for group in sorted(
        move_groups,
        key=lambda group: (-group.gain, group.lot, group.shard, group.has_turn),
    ):
        incoming[group.goal].append(group)
        new_loads[group.shard] -= group.size
        new_loads[group.goal] += group.size
    pending_shards = list(loads)
    while pending_shards:
        shard = pending_shards.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            group = incoming[shard].pop()
            new_loads[shard] -= group.size
            new_loads[group.shard] += group.size
            pending_shards.append(group.shard)
    return [group for accepted in incoming.values() for group in accepted], new_loads


def _apply_moves(proposals: DataFrame, move_groups: Sequence[Row]) -> DataFrame:
    accepted = create_local_dataframe(
        proposals,
        move_groups,
        "shard int, goal int, gain long, lot long, has_turn boolean, moved long",
    )
    new_shard = F.when(F.col("moved").isNull(), F.col("shard")).otherwise(F.col("goal"))
    return proposals.join(F.broadcast(accepted), _MOVE_GROUP_KEY, "left").withColumn(
        "shard", new_shard
    )


def _compute_fill_bytes(loads: Sequence[int], total_bytes: int) -> list[float]:
    """Return the bytes each shard needs to reach a common target size, or zero if it already exceeds that size."""
    sorted_loads = sorted(loads)
    while sorted_loads[-1] * len(sorted_loads) > total_bytes:
        total_bytes -= sorted_loads.pop()
    return [max(total_bytes / len(sorted_loads) - load, 0.0) for load in loads]


def _assign_by_byte_share(nodes: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Assign nodes to shards by cumulative size in `draw` order, giving each shard its share of bytes."""
    with_offsets = with_exclusive_prefix_sum(
        nodes, "shard", F.col("size"), ["draw", "node"]
    )
    bounds = F.lit(list(accumulate(shares))[:-1]).cast("array<double>")
    return with_offsets.withColumn(
        "shard",
        F.size(
            F.filter(bounds, lambda bound: bound <= F.col("shard") + F.col("size") / 2)
        ),
    )


def _with_slots(nodes: DataFrame, num_shards: int) -> DataFrame:
    counts = dict(nodes.groupBy("shard").count().collect())
    shard_offsets = F.lit(
        [0, *accumulate(counts.get(shard, 0) for shard in range(num_shards))]
    )
    numbered = with_exclusive_prefix_sum(
        nodes, "slot", F.lit(1), ["shard", "draw", "node"]
    )
    return numbered.withColumn("slot", F.col("slot") - shard_offsets[F.col("shard")])
