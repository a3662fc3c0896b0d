"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tallyfit.llm.support.tiles import TileLinker


@pytest.fixture
def tile_rows(monkeypatch):
    """Return a list that records how many sets each pass replicates into tiles."""
    counts, original_linked = [], TileLinker._linked

    def spy_linked(linker, placed_df):
        edges_df = original_linked(linker, placed_df)
        counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(TileLinker, "_linked", spy_linked)
    return counts
