"""Test the utilities shared by the corpus operators."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.errors import ConvergenceWarning
from tallyfit.llm.support import hashing, packets
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.components import connected_components
from tallyfit.llm.support.fitting import minimise
from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.sources import task_files
from tests.helpers import assert_rows_equal, create_df, get_physical_plan


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=20)))
def test_packets_round_trip_and_hashes_match_only_for_equal_strings(strings):
    column = Ragged.from_arrow(pa.array([b"skipped", *strings], pa.binary())[1:])
    hashes = hashing.string_hashes(column)
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(strings, hashes)))
    unpacked_strings, unpacked_hashes, flags = packets.unpack(
        packets.pack([column, hashes, hashes > 2**63])
    )
    assert unpacked_strings.to_binary().to_pylist() == strings
    assert (unpacked_hashes.tolist(), flags.tolist()) == (
        hashes.tolist(),
        (hashes > 2**63).tolist(),
    )


@pytest.mark.parametrize("width", [1, 2, 3, 7, 20, 31])
def test_reduce_windows_matches_sliding_window_sums(width):
    values = np.random.default_rng(width).integers(0, 1_000, 30)
    totals = hashing.reduce_windows(values, width, lambda left, right, _: left + right)
    assert totals.tolist() == [
        values[start : start + width].sum() for start in range(31 - width)
    ]


def test_interrupted_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(KeyboardInterrupt), task_files.create_file(
        f"file:{tmp_path}/file"
    ) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert not list(tmp_path.iterdir())


def test_skew_join_broadcasts_only_hot_keys_above_broadcast_limit(spark):
    keys = [0] * 300 + [-1] * 300 + [None] * 300 + list(range(1, 60))
    lookup_df = create_df(
        spark, "key int, value int", [(key, -key) for key in range(50)]
    )
    joined_df = skew_aware_left_join(
        create_df(spark, "key int", keys), lookup_df, "key", broadcast_rows=10
    )
    assert "Union" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, [(key, -key if key in range(50) else None) for key in keys]
    )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((199, node) for node in range(100, 199)),
        (500, 500),
        (100, 199),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


@pytest.mark.filterwarnings("error")
def test_minimise_warns_only_when_max_steps_is_reached():
    scales = np.array([1.0, 30.0, 900.0])

    def loss_and_gradient(weights):
        return scales @ (weights - 1) ** 2, 2 * scales * (weights - 1)

    assert minimise(loss_and_gradient, 3, penalty=0) == pytest.approx(
        [1, 1, 1], abs=1e-2
    )
    with pytest.warns(ConvergenceWarning):
        minimise(loss_and_gradient, 3, penalty=0, max_steps=2)
