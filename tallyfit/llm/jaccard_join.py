"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Shingles are counted over the corpus, and each set is sorted by ascending frequency. Similar sets
   must share a prefix shingle, so a set whose prefix shingles are all unique is pruned.
2. Identical sets are deduplicated. Sets that share a prefix shingle form its posting list. Each
   posting records its set's size and how many shingles follow, so a positional filter can drop
   postings that cannot match anything in the list before any set is shuffled. A list with no
   central posting (``IS_CENTRAL_SQL``), such as that of a boilerplate shingle, is skipped entirely.
3. Lists with the same leader (the central set with the smallest ID) form a neighbourhood, so a set
   is replicated once per leader rather than once per shingle. Neighbourhoods are joined in
   ``tiles`` by ``set_join``.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, first

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.set_join import SetCollection, prefix_lengths
from tallyfit.llm.support import arrays
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    Reply,
    Request,
)
from tallyfit.llm.support.components import connected_components
from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.llm.support.shingles import (
    deduplicate_sets,
    threshold_to_fraction,
    row_rank_sql,
    set_keys,
    shingle_sets,
    with_group_representative,
)
from tallyfit.llm.support.tiles import (
    IS_CENTRAL_SQL,
    EDGES_SCHEMA,
    SLICE_SHINGLES,
    TileLinker,
    reach_sql,
    union_components,
)
from tallyfit.session import materialize

_BLOCKS_PER_SHARD = 2
_SETS_SCHEMA = (
    "n_shingles bigint, set_key binary, n_prefix bigint, shared array<bigint>"
)


def _count_shingles(block: Block, _: None, width: int) -> Request:
    hashes, sets = shingle_sets(block.texts, width)
    return Request(
        hashes, [hashes.astype(np.uint32), np.bincount(sets.values).astype(np.uint32)]
    )


def _sum_shingle_counts(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum counts per address (truncated hash). Collisions only overestimate shingle frequency."""
    _, groups = np.unique(addresses, return_inverse=True)
    return np.minimum(np.bincount(groups, counts), 2**32 - 1).astype(np.uint32)[groups]


def _build_set_metadata(
    block: Block, counted: Reply, width: int, threshold: Fraction
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's set size and, if it can have a match, its digest and shared shingles."""
    hashes, sets = shingle_sets(block.texts, width)
    frequencies = np.empty(0) if counted.values is None else counted.values[sets.values]
    n_shared = arrays.segment_sums(frequencies > 1, sets.offsets)
    n_prefix = prefix_lengths(sets.lengths, n_shared, threshold)
    set_indices = arrays.lengths_to_run_ids(sets.lengths)
    shingles = hashes[sets.values]
    shared_indices = np.flatnonzero((frequencies > 1) & (n_prefix > 0)[set_indices])
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], set_indices[shared_indices]))
    ]
    shared = Ragged(
        shingles[shared_indices].view(np.int64),
        arrays.lengths_to_offsets(n_shared * (n_prefix > 0)),
    )
    return {
        "n_shingles": sets.lengths,
        "set_key": set_keys(Ragged(shingles, sets.offsets), n_prefix > 0),
        "n_prefix": n_prefix,
        "shared": shared.to_lists(),
    }


def _build_neighbourhoods(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each neighbourhood's members: sets that may match a central posting in their list."""
    postings = sets.selectExpr(
        "set_id",
        "n_shingles",
        "size(shared) AS n_shared",
        "posexplode(slice(shared, 1, int(n_prefix))) AS (place, shingle)",
    ).withColumn("reach", expr(reach_sql("n_shared - place", threshold)))
    list_stats = postings.groupBy("shingle").agg(
        expr(f"min(IF({IS_CENTRAL_SQL}, set_id, NULL)) AS leader"),
        expr(f"min(IF({IS_CENTRAL_SQL}, n_shingles, NULL)) AS smallest"),
        expr(f"max(IF({IS_CENTRAL_SQL}, reach, NULL)) AS farthest"),
        expr("count(*) AS n"),
    )
    list_stats = materialize(
        list_stats.filter("n > 1 AND leader IS NOT NULL").drop("n"), "index-lists"
    )
    candidates = skew_aware_left_join(postings, list_stats, "shingle").filter(
        "reach >= smallest AND n_shingles <= farthest"
    )
    members = candidates.groupBy("leader", "set_id", "n_shingles").agg(
        F.max("reach").alias("reach")
    )
    return materialize(members, "neighbourhoods")


def _has_overlap(query: np.ndarray, candidates: Ragged) -> np.ndarray:
    return (
        arrays.segment_sums(np.isin(candidates.values, query), candidates.offsets) > 0
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each set's smallest reachable root in the tile and, if requested, its link count.

    A pair is compared in every common neighbourhood where either set is central. To avoid double
    counting, it is counted only in the one with the smallest leader.
    """
    roots = tile["root"].to_numpy().copy()
    n_links = np.zeros(len(tile), np.int64)
    if count_links := "earlier" in tile.column_names:
        earlier, earlier_central = map(
            Ragged.from_arrow, (tile["earlier"], tile["earlier_central"])
        )
        weights = tile["copies"].to_numpy() * tile["is_target"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    shared = Ragged.from_arrow(tile["shared"])
    for query, matches in SetCollection(sizes, shared, threshold).answers():
        union_components(roots, query, matches)
        if count_links and tile["is_probe"][query].as_py():
            already_counted = _has_overlap(
                earlier_central.item(query), earlier[matches]
            )
            already_counted |= _has_overlap(
                earlier.item(query), earlier_central[matches]
            )
            n_links[query] = weights[matches[~already_counted]].sum()
    return pa.table({"set_id": tile["set_id"], "root": roots, "n_links": n_links})


def _find_all_edges(linker: TileLinker, members: DataFrame) -> DataFrame:
    """Return edges from ``set_id`` to ``root``, whose ``n_links`` sum to the set's link count."""
    preceding_window = Window.partitionBy("set_id").orderBy("leader")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    extra_columns = {
        "root": col("set_id"),
        "earlier": collect_list("leader").over(preceding_window),
        "earlier_central": expr(
            f"collect_list(IF({IS_CENTRAL_SQL}, leader, NULL))"
        ).over(preceding_window),
    }
    role_filters = (IS_CENTRAL_SQL, "true"), (f"NOT {IS_CENTRAL_SQL}", IS_CENTRAL_SQL)
    return linker.crosswise(members.withColumns(extra_columns), *role_filters)


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_column: str,
    text_column: str,
    count_links: bool = False,
    slice_shingles: int = SLICE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``rank``, its component's representative (``first``) and its counts."""
    exact_threshold = threshold_to_fraction(shingle_words, threshold)
    projected = docs.select(quoted(id_column), quoted(text_column))
    blocks = BlockedCorpus(projected, id_column, text_column, block_bytes)
    count_fn = partial(_count_shingles, width=shingle_words)
    shingle_counts = blocks.ask(
        count_fn, _sum_shingle_counts, blocks.n_shards(_BLOCKS_PER_SHARD * block_bytes)
    )
    metadata_fn = partial(
        _build_set_metadata, width=shingle_words, threshold=exact_threshold
    )
    with_metadata = blocks.with_columns(metadata_fn, _SETS_SCHEMA, shingle_counts)
    ranked = with_metadata.withColumn(
        "rank", expr(row_rank_sql(id_column, text_column))
    )
    rows = materialize(ranked.drop(id_column, text_column), "shingle-sets")

    sets = deduplicate_sets(rows, "n_prefix", "shared")
    members = _build_neighbourhoods(sets, exact_threshold)
    join_fn = partial(_join_tile, threshold=exact_threshold)
    set_contents = sets.select("set_id", "shared", "copies")
    schema = f"{EDGES_SCHEMA}, n_links bigint"
    linker = TileLinker(set_contents, join_fn, slice_shingles, schema)
    if not count_links:
        return with_group_representative(rows, sets, linker.components(members))
    edges = _find_all_edges(linker, members)
    link_counts = edges.groupBy("set_id").agg(expr("sum(n_links) AS n_others"))
    sets = sets.join(link_counts, "set_id", "left")
    sets = sets.withColumn("n_links", expr("copies - 1 + coalesce(n_others, 0)"))
    components = connected_components(edges.select("set_id", "root"))
    return with_group_representative(rows, sets, components, "n_links")


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_shingles: int = SLICE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer ID, ``n_shingles`` and ``component_id`` (its cluster's minimum ID).

    A document's set holds the 64-bit hashes of its distinct shingles of ``shingle_words`` words,
    with ASCII letters lowercased; a shorter text is a single shingle. Two documents are linked if
    the Jaccard similarity of their sets is at least ``threshold``, and clusters are the connected
    components. ``count_links`` adds ``n_links``, the number of direct matches, which requires
    verifying every candidate pair. ``slice_shingles`` and ``block_bytes`` limit task size and do
    not affect the result.

    A text that is NULL or has no words matches nothing. Every row is a document, so duplicate rows
    match each other; a component with only NULL IDs gets a NULL ``component_id``. Other columns are
    ignored. A very long text is compared whole, at eight bytes per word. Empty input gives empty
    output.
    """
    options = count_links, slice_shingles, block_bytes
    rows = _assign_components(
        docs, shingle_words, threshold, id_column, text_column, *options
    )
    return rows.selectExpr(
        f"rank.id AS {quoted(id_column)}",
        "n_shingles",
        "first.id AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each component of ``cluster_similar_documents``.

    All columns are preserved. Rows with the same ID and text are deduplicated, even if the text is
    empty.
    """
    rows = _assign_components(docs, shingle_words, threshold, id_column, text_column)
    # Using plain columns as join keys lets the join reuse the deduplication shuffle.
    join_keys = {
        "lacks_id": col("rank.lacks_id"),
        "id": expr("coalesce(bigint(rank.id), 0)"),
        "text": col("rank.text"),
    }
    representatives = (
        rows.filter("first = rank").withColumns(join_keys).select(*join_keys).distinct()
    )
    rank_sql = row_rank_sql(id_column, text_column)
    ranked = docs.selectExpr(f"{rank_sql} AS rank", "struct(*) AS row")
    deduplicated = (
        ranked.withColumns(join_keys).groupBy(*join_keys).agg(first("row").alias("row"))
    )
    return deduplicated.join(
        representatives.hint("shuffle_hash"), list(join_keys), "left_semi"
    ).select("row.*")
