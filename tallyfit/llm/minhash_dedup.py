"""Find near duplicates with HyperMinHash sketches, building full shingle sets only for verification.

1. Sketch each text map-side and deduplicate identical shingle sets.
2. Bucket the sets by LSH bands of their registers. A bucket's leader is its smallest set id, and
   all buckets with the same leader form a neighbourhood.
3. Use the collision-corrected similarity estimate to prune members with no candidate match in
   their neighbourhood.
4. Build full shingle sets for the remaining members. Within ``tiles``, each pair that passes the
   estimate is verified on the full sets, unless it is already in the same connected component.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.hyper_minhash import (
    N_BUCKETS,
    Sketches,
    band_keys,
    choose_band_width,
    compute_registers,
)
from tallyfit.llm.support import arrays
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.joins import skew_aware_left_join, with_aggregates
from tallyfit.llm.support.shingles import (
    deduplicate_sets,
    threshold_to_fraction,
    row_rank_sql,
    set_keys,
    shingle_sets,
    with_group_representative,
)
from tallyfit.llm.support.texts import apply_text_udf
from tallyfit.llm.support.tiles import (
    SLICE_SHINGLES,
    TileLinker,
    reach_sql,
    union_components,
)
from tallyfit.session import materialize

DEFAULT_MISS_RATE = 1e-6
# Larger neighbourhoods skip the single-task prefilter; the tiles apply the same estimate to them.
_PREFILTER_MEMBER_THRESHOLD = 256
_SKETCH_SCHEMA = "struct<n_shingles bigint, set_key binary, registers binary>"
_MEMBERS_SCHEMA = "leader bigint, set_id bigint, n_shingles bigint"


def _hash_shingle_sets(chunk: Ragged, width: int) -> Ragged:
    hashes, sets = shingle_sets(chunk, width)
    return Ragged(hashes[sets.values], sets.offsets)


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_registers(packed: Ragged) -> np.ndarray:
    return packed.values.view(np.uint16).reshape(-1, N_BUCKETS)


def _compute_sketches(chunk: Ragged, width: int) -> pa.StructArray:
    sets = _hash_shingle_sets(chunk, width)
    packed = (
        _matrix_to_ragged(compute_registers(sets).view(np.uint8))
        .to_binary()
        .cast(pa.binary())
    )
    columns = [pa.array(sets.lengths), set_keys(sets, sets.lengths > 0), packed]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "registers"])


def _build_neighbourhoods(
    sets: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Return each neighbourhood's members, skipping sets so small that only identical sets can match."""
    band_width = choose_band_width(float(threshold), miss_rate)

    def compute_band_keys(packed: Ragged) -> pa.ListArray:
        return _matrix_to_ragged(
            band_keys(_unpack_registers(packed), band_width)
        ).to_lists()

    numerator, denominator = threshold.as_integer_ratio()
    banded = sets.filter(
        f"n_shingles * {denominator} >= (n_shingles + 1) * {numerator}"
    ).select(
        "set_id",
        "n_shingles",
        apply_text_udf(compute_band_keys, "array<bigint>", col("registers")).alias(
            "bands"
        ),
    )
    postings = materialize(banded, "bands").selectExpr(
        "set_id", "n_shingles", "explode(bands) AS band"
    )
    with_leaders = with_aggregates(
        postings, "band", {"leader": F.min("set_id"), "n": count("*")}
    )
    members = with_leaders.filter("n > 1").select("leader", "set_id", "n_shingles")
    return materialize(members.distinct(), "neighbourhoods")


def _prefilter_by_sketch(
    members: DataFrame, sets: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Drop members whose sketch is too dissimilar to every other sketch in their neighbourhood."""

    def filter_candidates(rows: pa.Table) -> pa.Table:
        registers = _unpack_registers(Ragged.from_arrow(rows["registers"]))
        sketches = Sketches(registers, rows["n_shingles"].to_numpy())
        indices = np.arange(len(rows))
        is_candidate = np.zeros(len(rows), bool)
        for member in indices:
            if not is_candidate[member]:
                others = np.delete(indices, member)
                matches = sketches.plausible(
                    member, others, float(threshold), miss_rate
                )
                is_candidate[matches], is_candidate[member] = True, len(matches) > 0
        return rows.select(["leader", "set_id", "n_shingles"]).filter(is_candidate)

    large_sizes = (
        members.groupBy("leader")
        .count()
        .filter(col("count") > _PREFILTER_MEMBER_THRESHOLD)
    )
    with_sizes = skew_aware_left_join(
        members, materialize(large_sizes, "large-neighbourhoods"), "leader"
    )
    small_neighbourhoods = with_sizes.filter("count IS NULL").join(
        sets.select("set_id", "registers"), "set_id"
    )
    candidates = small_neighbourhoods.groupBy("leader").applyInArrow(
        filter_candidates, _MEMBERS_SCHEMA
    )
    return materialize(
        candidates.unionByName(with_sizes.dropna().drop("count")), "candidates"
    )


def _load_shingle_sets(
    corpus: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for each ``set_id`` in ``candidates``, joining to the corpus on ``rank``."""

    def compute_shingle_lists(chunk: Ragged) -> pa.ListArray:
        sets = _hash_shingle_sets(chunk, width)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    joined = skew_aware_left_join(
        corpus, materialize(candidates.select("rank", "set_id"), "wanted-rows"), "rank"
    )
    deduplicated = joined.select("set_id", "text").dropna().dropDuplicates(["set_id"])
    sets = deduplicated.select(
        "set_id",
        apply_text_udf(compute_shingle_lists, "array<bigint>", col("text")).alias(
            "shingles"
        ),
    )
    return materialize(sets, "full-sets")


def _link_tile(tile: pa.Table, threshold: Fraction, miss_rate: float) -> pa.Table:
    """Map each set to the smallest root reachable through links verified by exact Jaccard similarity."""
    sets = Ragged.from_arrow(tile["shingles"])
    hashes = Ragged(sets.values.view(np.uint64), sets.offsets)
    sketches = Sketches(compute_registers(hashes), sets.lengths)
    distinct, codes = np.unique(sets.values, return_inverse=True)
    sets, sizes = Ragged(codes, sets.offsets), sets.lengths
    roots = tile["root"].to_numpy().copy()
    is_pending = np.ones(len(tile), bool)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_pending[probe] = False
        if len(candidates := np.flatnonzero(is_pending & (roots != roots[probe]))):
            candidates = sketches.plausible(
                probe, candidates, float(threshold), miss_rate
            )
            in_probe = np.zeros(len(distinct), bool)
            candidate_sets = sets[candidates]
            in_probe[sets.item(probe)] = True
            overlaps = arrays.segment_sums(
                in_probe[candidate_sets.values], candidate_sets.offsets
            )
            union_sizes = sizes[probe] + sizes[candidates] - overlaps
            is_match = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            union_components(roots, probe, candidates[is_match])
    return pa.table({"set_id": tile["set_id"], "root": roots})


def _add_max_overlap(
    members: DataFrame, full_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add the ``reach`` bound; only shingles found in multiple components can link a set to another one."""
    member_sets = members.select("set_id", "root").distinct().join(full_sets, "set_id")
    postings = materialize(member_sets, "unsettled").selectExpr(
        "set_id", "root", "explode(shingles) AS key"
    )
    with_root_range = with_aggregates(
        postings, "key", {"low": F.min("root"), "high": F.max("root")}
    )
    counts = materialize(
        with_root_range.groupBy("set_id").agg(expr("count_if(low < high) AS n")),
        "overlaps",
    )
    reach = expr(reach_sql("n", threshold))
    return members.join(counts, "set_id").withColumn("reach", reach).drop("n")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = DEFAULT_MISS_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` (true for the smallest id).

    A document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words``
    ASCII-lowercased words; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold``, and ``component_id`` is the smallest id in the
    connected component. There are no false positives. LSH banding and the sketch estimate each miss
    a pair exactly at the threshold with a probability of about ``miss_rate``, and more similar
    pairs far less often.

    A text that is NULL or has no words is never linked. A very long text is sketched and verified
    without splitting, using eight bytes per word. Every row is a document: duplicate rows get the
    same result, and a component with only NULL ids has a NULL ``component_id`` and is kept. Other
    columns are ignored, and empty input gives empty output. ``slice_shingles`` limits task size and
    does not affect the result.
    """
    exact_threshold = threshold_to_fraction(shingle_words, threshold)
    rank_expr = row_rank_sql(id_column, text_column)
    corpus = docs.selectExpr(f"{rank_expr} AS rank", f"{quoted(text_column)} AS text")
    sketch = apply_text_udf(
        partial(_compute_sketches, width=shingle_words), _SKETCH_SCHEMA, col("text")
    )
    sketches = materialize(
        corpus.withColumn("sketch", sketch).select("rank", "sketch.*"), "sketches"
    )
    sets = deduplicate_sets(sketches, "registers")

    members = _prefilter_by_sketch(
        _build_neighbourhoods(sets, exact_threshold, miss_rate),
        sets,
        exact_threshold,
        miss_rate,
    )
    candidates = sets.join(members.select("set_id").distinct(), "set_id")
    full_sets = _load_shingle_sets(corpus, candidates, shingle_words)
    link_tile = partial(_link_tile, threshold=exact_threshold, miss_rate=miss_rate)
    components = TileLinker(full_sets, link_tile, slice_shingles).components(
        members,
        partial(_add_max_overlap, full_sets=full_sets, threshold=exact_threshold),
    )
    return with_group_representative(sketches, sets, components).selectExpr(
        f"rank.id AS {quoted(id_column)}",
        "n_shingles",
        "first.id AS component_id",
        "rank.id <=> first.id AS kept",
    )
