"""Tests that each batch of records is hash-partitioned losslessly into one block per shard."""

import numpy as np
import pytest

from alertlake.llm import arrays
from alertlake.llm.record_shuffle import pack_records, unpack_records


def random_records(count):
    return np.random.default_rng(0).integers(-(1 << 63), 1 << 63, (count, 3))


@pytest.mark.parametrize("shard_count", [1, 250, 50_000_000])
def test_packs_all_records_into_one_block_per_shard(shard_count):
    blocks = pack_records(records := random_records(10_000), shard_count)
    assert len(blocks["shard"].unique()) == len(blocks)
    assert sorted(unpack_records(blocks, 3).tolist()) == sorted(records.tolist())
    for i, shard in enumerate(blocks["shard"].to_pylist()):
        assert set(
            arrays.mix64(unpack_records(blocks[i : i + 1], 3)[:, 0].view(np.uint64))
            % shard_count
        ) == {shard}


def test_empty_input_produces_no_blocks():
    assert len(pack_records(random_records(0), 5)) == 0
