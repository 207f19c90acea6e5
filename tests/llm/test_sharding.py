import random
import zlib
from collections import Counter

import pytest

from deskroute.errors import ConcurrentWrite
from deskroute.llm import queries
from deskroute.llm.sharding import (
    SlotLoads,
    SlotMap,
    SlotMapStore,
    find_moved_records,
    record_size,
    write_shards,
)
from deskroute.runtime.files import CommitLog
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_formatted_plan


def make_random_loads(seed: int) -> SlotLoads:
    rng = random.Random(seed)
    return SlotLoads(tuple(rng.randrange(1, 1000) for _ in range(4096)), (1,) * 4096)


def shard_bytes(slot_map: SlotMap, loads: SlotLoads) -> list[int]:
    totals = Counter()
    for owner, size in zip(slot_map.owners, loads.bytes, strict=True):
        totals[owner] += size
    return [totals[shard] for shard in range(slot_map.shards)]


def test_shards_have_balanced_sizes_and_contiguous_positions(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 40)] * 700,
        *(generate_text(seed, seed % 90) for seed in range(1300)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    input_df = with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = queries.document_shards(spark, str(tmp_path))
    assert "Python" not in get_formatted_plan(
        sharded_df
    ) and "Arrow" not in get_formatted_plan(sharded_df)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert Counter(row[:3] for row in sharded_df.collect()) == expected
    shards = sharded_df.toPandas().groupby("shard")
    assert list(shards.groups) == list(range(24))
    assert shards["size"].sum().max() < 1.01 * shards["size"].sum().min()
    assert all(sorted(rows["slot"]) == list(range(len(rows))) for _, rows in shards)


def test_empty_table_yields_no_rows_and_uniform_slot_map(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_shards(spark, str(tmp_path)).collect() == []
    loads = SlotLoads.measure(documents(spark, []), record_size())
    assert set(Counter(SlotMap.balanced(loads, 16).owners).values()) == {256}


@pytest.mark.parametrize("shards", [23, 24, 25, 48])
def test_rebalancing_keeps_data_movement_near_minimum(shards):
    loads = make_random_loads(0)
    old_map = SlotMap.balanced(loads, 24)
    new_map = old_map.rebalanced(loads, shards)
    totals = shard_bytes(new_map, loads)
    assignments = zip(old_map.owners, new_map.owners, loads.bytes, strict=True)
    assert sum(totals) == sum(loads.bytes) and max(totals) < 1.011 * min(totals)
    moved_bytes = sum(
        size for old_shard, new_shard, size in assignments if old_shard != new_shard
    )
    assert moved_bytes <= 1.02 * sum(totals) * abs(shards - 24) / max(shards, 24)


def test_oversized_record_gets_dedicated_shard():
    loads = SlotLoads((10**9, *make_random_loads(0).bytes[1:]), (1,) * 4096)
    rebalanced_map = SlotMap.balanced(make_random_loads(0), 8).rebalanced(
        loads, tolerance=0
    )
    *other_sizes, max_size = sorted(shard_bytes(rebalanced_map, loads))
    assert max_size == 10**9 and max(other_sizes) < 1.01 * min(other_sizes)


def test_slot_map_versions_remain_readable_and_identify_moved_records(spark, tmp_path):
    records = documents(spark, (generate_text(seed, 20) for seed in range(400)))
    loads = SlotLoads.measure(records, record_size())
    store = SlotMapStore(spark, f"{tmp_path}/map")
    assert store.load() is None
    old_map = store.rebalance(loads, 4)
    new_map = store.rebalance(loads, 5)
    assert (store.load(1), store.load()) == (old_map, new_map)
    with pytest.raises(ConcurrentWrite):
        CommitLog(spark, f"{tmp_path}/map").commit(2, {})

    write_shards(with_clashing_columns(records), new_map, f"{tmp_path}/shards")
    new_shard_ids = (
        spark.read.parquet(f"{tmp_path}/shards/shard=4").select("doc_id").collect()
    )
    moved_ids = find_moved_records(records, old_map, new_map).select("doc_id").collect()
    assert moved_ids and sorted(moved_ids) == sorted(new_shard_ids)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 400
