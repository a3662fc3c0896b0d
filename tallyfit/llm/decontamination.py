"""Detect benchmark contamination in documents using approximate passage matching.

Spark splits the benchmark into partitions of bounded size and writes a ``qgram_index`` for each to
the shared folder. The documents are then scanned once, and each batch is searched against every
index partition. Documents are neither shuffled nor persisted, and no benchmark item is collected to
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    substring,
    xxhash64,
    zeroifnull,
)

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.qgram_index import PassageIndex
from tallyfit.llm.support import arrays
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.blocks import estimate_text_bytes
from tallyfit.llm.support.texts import apply_text_udf, is_utf8_start_byte
from tallyfit.session import new_work_folder
from tallyfit.sources.folder import Folder

INDEX_BYTES = 2 * 2**20
_INDEX_CACHE_BYTES = 192 * 2**20
_SPACE = ord(" ")
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_MATCHES_SCHEMA = (
    "array<struct<item_id bigint, start bigint, end bigint, edits bigint>>"
)
_INDEX_PARTS_SCHEMA = pa.schema({"path": pa.string(), "with_symbols": pa.bool_()})


@dataclass(frozen=True)
class MatchConfig:
    """Matching options. Case, whitespace and punctuation around words are always ignored.

    Each item is split into passages of ``passage_chars`` with 50% overlap, so partial copies of a
    long item are also found. A passage may differ by ``edit_rate`` edits per character, rounded
    down, so a very short passage must match exactly.
    """

    edit_rate: float = 0.1
    q: int = 8
    passage_chars: int = 96

    def __post_init__(self) -> None:
        if min(self.q, self.passage_chars) < 1 or not 0 <= self.edit_rate < 1:
            raise ValueError(
                "need q and passage_chars of at least 1, and an edit_rate below 1"
            )

    def edit_budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(self.edit_rate * lengths + 1e-9).astype(np.int64)

    def gram_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the largest gram size, up to ``q``, at which allowed edits leave a gram intact."""
        return np.minimum(lengths // (self.edit_budgets(lengths) + 1), self.q)


def normalize_texts(
    texts: Ragged, with_symbols: bool = False
) -> tuple[Ragged, np.ndarray]:
    """Convert texts to lowercase code points, collapsing runs of non-word characters to one space.

    ``with_symbols`` treats everything except whitespace as a word character. Also returns each
    remaining character's position in its original text.
    """
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    continuation_bytes = np.flatnonzero(~is_utf8_start_byte(texts.values))
    offsets = texts.offsets - np.searchsorted(continuation_bytes, texts.offsets)
    lookup = np.full(max(code_points.max(initial=0), 127) + 1, _SPACE, np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        if not chr(code_point).isspace() if with_symbols else chr(code_point).isalnum():
            lookup[code_point] = ord(chr(code_point).casefold()[0])
    casefolded = lookup.take(code_points)
    after_space = np.append(True, casefolded == _SPACE)
    after_space[offsets] = True
    keep_indices = np.flatnonzero((casefolded != _SPACE) | ~after_space[:-1])
    new_offsets = np.searchsorted(keep_indices, offsets)
    positions = keep_indices - np.repeat(offsets[:-1], np.diff(new_offsets))
    return Ragged(casefolded[keep_indices], new_offsets), positions


def _split_passages(items: Ragged, passage_chars: int) -> tuple[np.ndarray, Ragged]:
    """Return (item indices, passages). An item's last passage ends with its last word."""
    ends_in_space = np.append(0, items.values)[items.offsets[1:]] == _SPACE
    lengths = np.maximum(items.lengths - ends_in_space, 0)
    stride = math.ceil(passage_chars / 2)
    max_starts = np.maximum(lengths - passage_chars, 0)
    counts = np.where(lengths > 0, 1 - (-max_starts // stride), 0)
    item_indices = arrays.lengths_to_run_ids(counts)
    starts = np.minimum(
        arrays.concat_ranges(0, counts) * stride, max_starts[item_indices]
    )
    sizes = (lengths - max_starts)[item_indices]
    characters = items.values[
        arrays.concat_ranges(items.offsets[item_indices] + starts, sizes)
    ]
    return item_indices, Ragged(characters, arrays.lengths_to_offsets(sizes))


def _write_indexes(items: pa.Table, folder: str, config: MatchConfig) -> pa.Table:
    """Index one partition, writing a file per gram size. Items with no words keep their symbols."""
    ids = items["item_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    texts = Ragged.from_arrow(items["text"])
    index_files = []
    has_no_words = normalize_texts(texts)[0].lengths == 0
    for with_symbols in np.unique(has_no_words).tolist():
        selected = np.flatnonzero(has_no_words == with_symbols)
        item_indices, passages = _split_passages(
            normalize_texts(texts[selected], with_symbols)[0], config.passage_chars
        )
        gram_sizes = config.gram_sizes(passages.lengths)
        for q in np.unique(gram_sizes).tolist():
            passage_indices = np.flatnonzero(gram_sizes == q)
            max_edits = config.edit_budgets(passages.lengths[passage_indices])
            path = f"{folder}/part-{items['part'][0]}-{len(index_files)}.arrow"
            PassageIndex.of(
                passages[passage_indices],
                ids[selected][item_indices[passage_indices]],
                max_edits,
                q,
            ).save(path)
            index_files.append({"path": path, "with_symbols": with_symbols})
    return pa.Table.from_pylist(index_files, _INDEX_PARTS_SCHEMA)


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches, given as array columns of (text, item, start, end, edits)."""
    text_indices, item_ids, starts, ends, edits = matches[:, np.lexsort(matches[2::-1])]
    # Offset each (text, item) group so that spans from different groups never merge.
    group_offsets = np.cumsum(arrays.run_starts(text_indices, item_ids)) * (
        ends.max(initial=0) + 1
    )
    prev_max_end = np.append(-1, np.maximum.accumulate(ends + group_offsets))[:-1]
    first = np.flatnonzero(starts + group_offsets > prev_max_end)
    merged = np.maximum.reduceat(ends, first), np.minimum.reduceat(edits, first)
    return np.stack([text_indices[first], item_ids[first], starts[first], *merged])


class _IndexSearcher:
    """Searches saved indexes. Each task caches loaded indexes, up to ``_INDEX_CACHE_BYTES``."""

    def __init__(self, paths: Mapping[bool, Sequence[str]]) -> None:
        self._paths = paths
        self._room = _INDEX_CACHE_BYTES
        self._kept: dict[str, PassageIndex] = {}

    def _index(self, path: str) -> PassageIndex:
        index = self._kept.get(path) or PassageIndex.load(path)
        if path not in self._kept and index.n_bytes <= self._room:
            self._kept[path], self._room = index, self._room - index.n_bytes
        return index

    def search(self, raw_texts: Ragged) -> pa.ListArray:
        """Return each text's matching spans, sorted by item and position."""
        matches = [np.empty((5, 0), np.int64)]
        for with_symbols, paths in self._paths.items():
            texts, positions = normalize_texts(raw_texts, with_symbols)
            for path in paths:
                text_indices, item_ids, starts, ends, edits = self._index(path).search(
                    texts
                )
                first, last = (
                    positions[texts.offsets[text_indices] + pos]
                    for pos in (starts, ends - 1)
                )
                matches.append(
                    np.stack([text_indices, item_ids, first, last + 1, edits])
                )
        text_indices, item_ids, starts, ends, edits = _merge_overlapping_matches(
            np.hstack(matches)
        )
        nullable_ids = pa.array(item_ids, mask=item_ids == _NULL_ID_SENTINEL)
        return arrays.struct_lists(
            text_indices,
            len(raw_texts),
            item_id=nullable_ids,
            start=starts,
            end=ends,
            edits=edits,
        )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_column: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``matches`` and ``contaminated`` for a ``benchmark`` of integer ``item_id`` and ``text``.

    A match holds an ``item_id``, the span's character offsets ``start`` and ``end``, and the
    ``edits`` of its closest passage. Every item is searched, however short. Short items such as
    "yes" also occur in clean text, so ``match_bytes`` reports the size of a document's longest
    match for weighting. The index has one partition per ``index_bytes`` of benchmark text, and a
    task holds only a few partitions in memory at a time.

    NULL and blank texts on either side match nothing, nor does an empty benchmark. Benchmark items
    are deduplicated; duplicate documents are each checked. A very long text is searched whole by
    one task, whose memory use scales with the text size. Existing columns with the output names are
    overwritten.
    """
    spark = docs.sparkSession
    folder = Folder(spark, new_work_folder(spark, "benchmark-index")).location()
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = items.distinct()
    n_partitions = max(
        math.ceil(estimate_text_bytes(items, col("text")) / index_bytes), 1
    )
    partitioned = items.withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(n_partitions))
    )
    index_files = (
        partitioned.repartition(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            lambda partition: _write_indexes(partition, folder, config),
            "path string, with_symbols boolean",
        )
    )
    index_paths = dict(
        index_files.groupBy("with_symbols").agg(collect_list("path")).collect()
    )
    text = make_valid_utf8(quoted(text_column))
    with_matches = docs.withColumn(
        "matches",
        apply_text_udf(_IndexSearcher(index_paths).search, _MATCHES_SCHEMA, text),
    )
    longest_match = array_max(
        expr("transform(matches, m -> (m.end - m.start AS size, m.start))")
    )
    matched_text = substring(
        text,
        (longest_match["start"] + 1).cast("int"),
        longest_match["size"].cast("int"),
    )
    match_bytes = zeroifnull(octet_length(matched_text)).cast("bigint")
    return with_matches.withColumns(
        {"contaminated": size("matches") > 0, "match_bytes": match_bytes}
    )
