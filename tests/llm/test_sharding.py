"""Test the balance, stability and output files of lookup table sharding."""

from collections import Counter

import pytest
import xxhash

from tardywing.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose
from tests.support import row_multiset, get_physical_plan


def test_slot_table_matches_round_robin_over_preference_lists():
    size, slot_to_shard = 101, {}
    preferences = {}
    for shard in (2, 5, 9):
        offset, step = (
            xxhash.xxh64_intdigest(f"{kind} {shard}".encode())
            for kind in ("offset", "step")
        )
        preferences[shard] = [
            (offset + i * (step % (size - 1) + 1)) % size for i in range(size)
        ]
    for i in range(size):
        shard = (2, 5, 9)[i % 3]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    assert build_slot_table([9, 2, 5, 2], size) == [
        slot_to_shard[slot] for slot in range(size)
    ]


def test_slots_are_balanced_and_few_move_on_shard_removal():
    before = build_slot_table(range(64))
    after = build_slot_table([shard for shard in range(64) if shard != 17])
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < before.count(
        17
    )


@pytest.mark.parametrize(
    "shards, size",
    [(range(3), 100), ([], 101), (range(200), 101), (range(3), 4_194_319)],
)
def test_slot_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(shards, size)


def test_rows_are_written_to_shards_by_key_hash(spark, tmp_path):
    docs = create_documents_df(
        spark,
        [(doc_id, generate_prose(doc_id, 5)) for doc_id in range(200)]
        + EDGE_CASE_DOCUMENTS
        + [(7, "long " * 10**6)],
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), range(4), table_size=401)
    assert row_multiset(written_df.drop("slot", "shard")) == row_multiset(docs)
    slot_to_shard = build_slot_table(range(4), 401)
    for doc_id, slot, shard in (
        written_df.select("doc_id", "slot", "shard").dropna().collect()
    ):
        expected_slot = (
            int.from_bytes(xxhash.xxh64_digest(b"%d" % doc_id, 42), signed=True) % 401
        )
        assert (slot, shard) == (expected_slot, slot_to_shard[expected_slot])
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4

    resharded_df = assign_shards(written_df, [8, 9], table_size=401)
    assert sorted(resharded_df.columns) == sorted(written_df.columns)
    assert set(row_multiset(resharded_df.select("shard"))) == {(8,), (9,)}
    assert "BroadcastHashJoin" in get_physical_plan(
        resharded_df
    ) and "hashpartitioning" not in get_physical_plan(resharded_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            create_documents_df(spark, []),
            str(tmp_path / "shards"),
            range(4),
            table_size=401,
        ).collect()
        == []
    )
