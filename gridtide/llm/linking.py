"""Build edges that connect the similar members of each group, for groups of any size.

A task compares the members of one bounded-size *tile* and emits one edge per member instead of all
pairs. A small group is a single tile. A large group is split into blocks, each of which is compared
together with the same few sampled *pivots*. This connects a large component at linear cost. Only
members outside the largest component are then compared with all others, so no link is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_min,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridtide.llm import execution, hot_groups
from gridtide.llm.execution import Batches

MEMBERS_PER_BLOCK = 128
N_PIVOTS = 8

# With up to this many blocks outside the largest component, comparing is cheaper than pruning.
MAX_UNPRUNED_BLOCKS = 4

# Maps an array of payloads to a square boolean matrix of pairwise similarity.
Compare = Callable[[pa.Array], np.ndarray]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: Compare,
    prune: Callable[[DataFrame], DataFrame],
    large_group_payloads: DataFrame | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all similar pairs within groups.

    ``members`` has ``group``, ``id``, ``load`` (the fraction of a block the member occupies) and
    ``group_load`` (the group's total). ``payloads`` has ``id`` and ``payload``. ``prune`` may drop
    members of large groups that provably match no other member. Pass ``large_group_payloads`` if
    the payloads of large-group members can be selected without a join.
    """
    n_blocks = ceil("group_load")
    block_id = pmod(xxhash64("id"), n_blocks)
    uniform_hash = pmod(xxhash64("id", lit("scout")), lit(1 << 40)) / (1 << 40)
    is_pivot = uniform_hash * col("group_load") * MEMBERS_PER_BLOCK < N_PIVOTS
    first, last = (
        when(is_pivot, bound).otherwise(block_id) for bound in (0, n_blocks - 1)
    )
    tiled = hot_groups.explode_range(
        members.withColumn("is_scout", is_pivot), "tile", first, last
    )
    in_large_group = (n_blocks > 1) & (col("tile") == block_id)
    tiled = tiled.withColumn("load", when(in_large_group, col("load")))
    roots = execution.materialize(
        _find_tile_roots(tiled, payloads, compare, "id"), "roots"
    )
    edges = _contract_edges(roots)

    large_group_members = roots.filter(col("load").isNotNull())
    if not large_group_members.count():
        return edges
    pivots = _pivot_components(roots)
    unresolved = _filter_multi_component_groups(large_group_members, pivots)
    needs_pruning = col("rest_blocks") > MAX_UNPRUNED_BLOCKS
    if unresolved.filter(needs_pruning).count():
        pruned = execution.materialize(
            prune(unresolved.filter(needs_pruning)), "pruned"
        )
        unresolved = unresolved.filter(~needs_pruning).unionByName(
            _filter_multi_component_groups(pruned, pivots)
        )
    payloads = payloads if large_group_payloads is None else large_group_payloads
    remaining_roots = _find_tile_roots(
        _remaining_tiles(unresolved), payloads, compare, "root"
    )
    return edges.union(remaining_roots.select("id", "root"))


def _contract_edges(roots: DataFrame) -> DataFrame:
    """Emit one edge per member across all its groups, plus edges that connect its roots."""
    roots_by_id = roots.groupBy("id").agg(collect_set("root").alias("roots"))
    node = explode(array_append("roots", col("id")))
    return roots_by_id.select(node.alias("a"), array_min("roots").alias("b"))


def _pivot_components(roots: DataFrame) -> DataFrame:
    """Map each pivot (``root``) to the smallest pivot connected to it in any block (``family``)."""
    stats = roots.groupBy("group", "id").agg(
        F.min("root").alias("family"), count("*").alias("n")
    )
    pivots = stats.filter("n > 1").selectExpr("group", "id AS root", "family")
    return execution.materialize(pivots, "scouts")


def _filter_multi_component_groups(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return members of multi-component groups, with the largest component's roots as ``core``."""
    members = hot_groups.with_salt(members.select("group", "id", "load", "root"), "id")
    load = F.sum("load").alias("load")
    salt_mask = bit_or(hot_groups.SALT_MASK).alias(hot_groups.SALT_MASK)
    components = (
        members.groupBy("group", "root")
        .agg(load, hot_groups.salt_mask_agg())
        .join(pivots, ["group", "root"], "left")
        .groupBy("group", coalesce("family", "root"))
        .agg(load, salt_mask, collect_list("root").alias("roots"))
    )
    groups = (
        components.groupBy("group")
        .agg(
            F.max(struct("load", "roots")).roots.alias("core"),
            ceil(F.max("load")).alias("core_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("rest_blocks"),
            salt_mask,
        )
        .filter("rest_blocks > 0")
    )
    return execution.materialize(
        hot_groups.salted_join(members, groups, "group"), "divided-groups"
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each member outside ``core`` with every other member of its group."""
    # Non-core blocks are numbered first. Core blocks are never compared with each other.
    in_core = array_contains("core", col("root"))
    rest_blocks = col("rest_blocks")
    block = when(in_core, rest_blocks + pmod(xxhash64("id"), "core_blocks")).otherwise(
        pmod(xxhash64("id"), rest_blocks)
    )
    n_pairs = when(in_core, rest_blocks).otherwise(rest_blocks + col("core_blocks"))
    pairs = hot_groups.explode_range(members, "met", lit(0), n_pairs - 1)
    return pairs.withColumns(
        {"tile": _pair_key(block, col("met")), "is_scout": lit(False)}
    )


def _pair_key(block: Column, other: Column) -> Column:
    return shiftleft(least(block, other), 32) + greatest(block, other)


def _find_tile_roots(
    tiled: DataFrame, payloads: DataFrame, compare: Compare, id_col: str
) -> DataFrame:
    """Find each member's root, the first member connected to it in its tile. Pivots sort first.

    Members and roots are identified by ``id_col``, so members with the same value add no edge.
    """

    def find_roots(batches: Batches) -> Batches:
        for batch in batches:
            members = batch["members"].flatten()
            offsets = batch["members"].offsets.to_numpy()
            offsets = offsets - offsets[0]
            payloads = members.field("payload")
            roots = np.arange(len(members))
            for start, end in zip(offsets[:-1], offsets[1:]):
                roots[start:end] = start + component_roots(compare(payloads[start:end]))
            yield pa.record_batch(
                {
                    "group": np.repeat(batch["group"].to_numpy(), np.diff(offsets)),
                    "id": members.field("id"),
                    "load": members.field("load"),
                    "root": members.field("id").take(roots),
                }
            )

    member = struct(~col("is_scout"), col(id_col).alias("id"), "load", "payload")
    tiles = (
        payloads.join(execution.hint_shuffle_hash(tiled), "id")
        .groupBy("group", "tile")
        .agg(sort_array(collect_set(member)).alias("members"))
    )
    return execution.map_batches(
        tiles, find_roots, "group long, id long, load double, root long"
    )


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    ``adjacency`` must be symmetric with a true diagonal.
    """
    roots = adjacency.argmax(axis=1)
    while roots.any():
        next_roots = np.where(adjacency, roots[roots], len(roots)).min(axis=1)
        if (next_roots == roots).all():
            break
        roots = next_roots
    return roots
