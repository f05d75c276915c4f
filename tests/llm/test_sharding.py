import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from gridtide.llm import queries
from gridtide.llm.sharding import assign_shards, largest_differencing
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    read_document_rows,
    sort_rows,
    make_edge_case_rows,
)


def validate_shards_and_get_sizes(shards_df, rows):
    """Validate rows, slot numbering and duplicate co-location, then return sorted shard sizes."""
    assignments = collect_tuples(
        shards_df, "doc_id", "size", "text_crc32", "shard", "slot"
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert [row[:3] for row in assignments] == expected
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for _, size, crc32, shard, slot in assignments:
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_checksum[crc32].add(shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_checksum.values())
    return sorted(sizes.values())


def test_largest_differencing_beats_greedy_on_textbook_example():
    weights = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(weights, 2), weights)) == [14, 16]
    assert sorted(np.bincount(largest_differencing(weights, 3), weights)) == [8, 11, 11]
    assert sorted(largest_differencing(weights, 7)) == [0, 1, 2, 3, 4]


def test_balanced_shards_query_keeps_sizes_within_one_percent(spark, data_dir):
    sizes = validate_shards_and_get_sizes(
        queries.balanced_shards(spark, data_dir), read_document_rows(data_dir)
    )
    assert len(sizes) == 16 and sizes[-1] < 1.01 * sizes[0]


def test_hierarchical_sharding_balances_skewed_input_deterministically():
    rng = random.Random(2)
    rows = [
        (n, f"{n}" + "x" * rng.randrange(400) if n % 3 else "y" * 200)
        for n in range(6000)
    ]
    shards_df = assign_shards(documents(rows), 8, items_per_chunk=100)
    *other_sizes, hot_shard_size = validate_shards_and_get_sizes(shards_df, rows)
    assert hot_shard_size == 2000 * 201 and other_sizes[-1] - other_sizes[0] < 50
    reordered_df = documents(rows[::-1]).repartition(3)
    assert collect_tuples(shards_df) == collect_tuples(
        assign_shards(reordered_df, 8, items_per_chunk=100)
    )


def test_handles_edge_case_rows_and_empty_input():
    assert (
        len(
            validate_shards_and_get_sizes(
                assign_shards(documents(make_edge_case_rows()), 4),
                make_edge_case_rows(),
            )
        )
        == 4
    )
    assert collect_tuples(assign_shards(documents([]), 4)) == []
