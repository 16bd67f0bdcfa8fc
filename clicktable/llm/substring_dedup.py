"""Deduplicate long substrings across the corpus using run-length compressed indexes.

A corpus-wide index would not fit in memory, so the text is partitioned into blocks that co-locate equal substrings:

1. A *window* is a substring of the target length, and its *anchor* (minimizer) is the smallest hash of its shorter
   substrings. Equal windows have equal anchors, so a window with a unique anchor does not need indexing.
2. Every other window is routed by its anchor's *home*, a routing key derived from the anchor's first location. Adjacent
   windows usually share a home and are shuffled as one passage, so a home groups a text with its exact and near duplicates.
3. Each block of homes is indexed, and its matching statistics flag the windows that have an earlier occurrence.
4. A home that exceeds the block size is split across blocks. Its unresolved windows go through another pass with
   longer anchors, which separate windows that only share a common phrase.

Hashes are used only for routing. Windows are compared by their bytes, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.llm.batches import (
    to_list_array,
    concat_aranges,
    map_batches,
    counts_to_offsets,
    to_byte_buffer,
    run_offsets,
    slices_by_size,
)
from clicktable.llm.corpus import get_document_texts
from clicktable.llm.run_index import RunLengthIndex
from clicktable.llm.shuffles import join_groups, checkpoint_and_release_shuffles
from clicktable.sources.storage import drop_size_estimates

_WINDOWS_PER_SCAN = 1 << 16
_WINDOWS_PER_PASSAGE = 900
_ROUTING_KEY_BITS = 14

_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, block_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then offset. They may overlap but never cross document boundaries.
    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, ``stop``) and the ``kept`` bytes.
    A span boundary may split a character, so use ``make_valid_utf8`` to convert ``kept`` to text.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output. Each task indexes about
    ``block_bytes`` at a time, regardless of document length or skew.
    """
    if length < 1 or block_bytes < 2 * length:
        raise ValueError(
            "the length must be positive, and a block must hold at least two strings of that length"
        )
    texts = get_document_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("content")
    )
    duplicate_ranges = reduce(
        DataFrame.union, _find_repeated_windows(texts, length, block_bytes)
    )
    ranges_by_doc = duplicate_ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("windows")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return map_batches(
        texts.join(ranges_by_doc, "doc_id", "left"),
        partial(_remove_ranges, length),
        schema,
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield, for each pass, the position ranges (``doc_id``, ``start``, ``stop``) where duplicate windows start."""
    passages = texts.withColumn("start", F.lit(0).cast("long"))
    for anchor_bytes in chain(
        [(length + 2) // 3, length - length // 6], repeat(length)
    ):
        routed = checkpoint_and_release_shuffles(
            _route_by_anchor(passages, length, anchor_bytes)
        )
        group_sizes = checkpoint_and_release_shuffles(
            routed.groupBy("home").agg(F.sum(F.length("content")).alias("size"))
        )
        total_bytes, max_group_bytes = group_sizes.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
        ).first()
        salt = F.pmod(
            F.xxhash64("doc_id", "start"), F.ceil(F.col("size") / block_bytes)
        )
        blocks = join_groups(
            routed, group_sizes, "home", "size", ["doc_id", "start"]
        ).select(
            F.pmod(F.xxhash64("home", salt), total_bytes // block_bytes + 1).alias(
                "block"
            ),
            (F.col("size") > block_bytes).alias("is_split"),
            *("doc_id", "start", "content"),
        )
        schema = "doc_id long, start long, stop long, content binary"
        marked = checkpoint_and_release_shuffles(
            blocks.groupBy("block").applyInArrow(
                lambda block: _mark_block_duplicates(block, length), schema
            )
        )
        yield marked.filter(F.col("content").isNull()).drop("content")
        if max_group_bytes <= block_bytes:
            return
        passages = (
            drop_size_estimates(marked)
            .filter(F.col("content").isNotNull())
            .drop("stop")
        )


def _route_by_anchor(passages: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Extract the windows with a repeated anchor as passages, each tagged with its ``home`` routing key."""
    schema = (
        "anchor long, doc_id long, start long, first int, end int, is_periodic boolean"
    )
    # Scanning the text twice is cheaper than persisting its anchors.
    anchors = map_batches(
        passages, partial(_find_anchor_runs, length, anchor_bytes), schema
    )
    location_key = F.shiftleft("doc_id", 8).bitwiseXOR(
        F.shiftright(F.col("start") + F.col("first"), _ROUTING_KEY_BITS)
    )
    # Full-window anchors are their own routing key. Each block then keeps one copy per window, ensuring termination.
    routing_key = F.min(location_key if anchor_bytes < length else "anchor")
    occurrences = F.sum(F.col("is_periodic").cast("int") + 1)
    repeated_anchors = checkpoint_and_release_shuffles(
        anchors.groupBy("anchor")
        .agg(routing_key.alias("home"), occurrences.alias("n"))
        .filter("n > 1")
    )
    candidate_ranges = (
        join_groups(
            anchors.drop("is_periodic"),
            repeated_anchors,
            "anchor",
            "n",
            ["doc_id", "start", "first"],
        )
        .groupBy("doc_id", "start")
        .agg(
            F.sort_array(F.collect_list(F.struct("first", "end", "home"))).alias(
                "wanted"
            )
        )
    )
    candidates = passages.join(
        checkpoint_and_release_shuffles(candidate_ranges), ["doc_id", "start"]
    )
    return map_batches(
        candidates,
        partial(_extract_passages, length),
        "home long, doc_id long, start long, content binary",
    )


def _find_anchor_runs(
    length: int, anchor_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing an anchor. A run is periodic if it contains the anchor more than once."""
    data, offsets = to_byte_buffer(batch["content"])
    doc_ids = batch["doc_id"].to_numpy()
    starts = batch["start"].to_numpy()
    window_ends = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    edges = np.column_stack([offsets[:-1], window_ends]).ravel()
    for scan_start in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        hashes = _hash_substrings(
            data[scan_start : scan_start + _WINDOWS_PER_SCAN + length - 1], anchor_bytes
        )
        anchor_positions = _sliding_argmin(hashes, length - anchor_bytes + 1)
        inner_edges = edges[
            slice(*edges.searchsorted([scan_start, scan_start + len(anchor_positions)]))
        ]
        bounds = np.unique(
            np.concatenate([run_offsets(anchor_positions) + scan_start, inner_edges])
        )
        anchors = hashes[anchor_positions[bounds[:-1] - scan_start]].view(np.int64)
        passage_idx, crosses_boundary = np.divmod(
            edges.searchsorted(bounds[:-1], "right") - 1, 2
        )
        runs = run_offsets(anchors, passage_idx, crosses_boundary)
        is_within_passage = crosses_boundary[runs[:-1]] == 0
        run_starts = runs[:-1][is_within_passage]
        run_ends = runs[1:][is_within_passage]
        passage_idx = passage_idx[run_starts]
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": doc_ids[passage_idx],
                "start": starts[passage_idx],
                "first": (bounds[run_starts] - offsets[passage_idx]).astype(np.int32),
                "end": (bounds[run_ends] - offsets[passage_idx]).astype(np.int32),
                "is_periodic": run_ends - run_starts > 1,
            }
        )


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself so that each entry covers ``width`` elements."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    hashes = _BYTE_HASHES.take(data)
    for level, shift in enumerate(_doubling_shifts(width)):
        combined = hashes[:-shift] * np.uint64(_HASH_MULTIPLIER + 2 * level)
        combined ^= hashes[shift:]
        hashes = combined
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    packed = hashes & np.uint64(0xFFFFFFFF00000000)
    packed |= np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(width):
        packed = np.minimum(packed[:-shift], packed[shift:])
    return packed.astype(np.uint32)


def _merge_ranges(range_lists: pa.ListArray, reach: int) -> tuple[np.ndarray, ...]:
    """Merge the sorted ranges in each list that are at most ``reach`` apart and match on any extra fields.

    Returns the list index, start, stop and extra fields of the merged ranges.
    """
    row_idx = pc.list_parent_indices(range_lists).to_numpy()
    start, stop, *extra_fields = (
        field.to_numpy() for field in range_lists.flatten().flatten()
    )
    cumulative_gaps = np.cumsum(start > np.roll(stop, 1) + reach)
    runs = run_offsets(row_idx, cumulative_gaps, *extra_fields)
    return (
        row_idx[runs[:-1]],
        start[runs[:-1]],
        stop[runs[1:] - 1],
        *(field[runs[:-1]] for field in extra_fields),
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    content = data.tobytes()
    return [content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]


def _extract_passages(length: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = to_byte_buffer(batch["content"])
    row_idx, first, end, routing_keys = _merge_ranges(batch["wanted"], reach=0)
    passage_counts = -((first - end) // _WINDOWS_PER_PASSAGE)
    row_idx = row_idx.repeat(passage_counts)
    first = first.repeat(passage_counts) + _WINDOWS_PER_PASSAGE * concat_aranges(
        passage_counts
    )
    end = np.minimum(end.repeat(passage_counts), first + _WINDOWS_PER_PASSAGE)
    routing_keys = routing_keys.repeat(passage_counts)
    doc_ids = batch["doc_id"].to_numpy()[row_idx]
    starts = batch["start"].to_numpy()[row_idx] + first
    # Passages overlap, so their total size can far exceed that of the input batch.
    for chunk in slices_by_size(end - first + length - 1, 2 * len(data)):
        content = _slice_bytes(
            data,
            (offsets[row_idx] + first)[chunk],
            (offsets[row_idx] + end + length - 1)[chunk],
        )
        yield pa.record_batch(
            {
                "home": routing_keys[chunk],
                "doc_id": doc_ids[chunk],
                "start": starts[chunk],
                "content": content,
            }
        )


def _mark_block_duplicates(block: pa.Table, length: int) -> pa.Table:
    """Return duplicate window ranges, plus ranges (with ``content``) that may still occur earlier in another block."""
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = to_byte_buffer(block["content"].combine_chunks())
    is_duplicate = RunLengthIndex(data, offsets).starts_earlier(length)
    window_ends = offsets[1:] - length + 1
    bounds = np.unique(
        np.concatenate([run_offsets(is_duplicate), offsets, window_ends])
    )
    first, end = bounds[:-1], bounds[1:]
    row_idx = offsets.searchsorted(first, "right") - 1
    should_emit = is_duplicate[first] | (
        block["is_split"].to_numpy()[row_idx] & (first < window_ends[row_idx])
    )
    first = first[should_emit]
    end = end[should_emit]
    row_idx = row_idx[should_emit]
    shift = block["start"].to_numpy()[row_idx] - offsets[row_idx]
    content = pa.array(
        _slice_bytes(data, first, end + length - 1),
        pa.binary(),
        mask=is_duplicate[first],
    )
    doc_ids = block["doc_id"].to_numpy()[row_idx]
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": first + shift,
            "stop": end + shift,
            "content": content,
        }
    )


def _remove_ranges(length: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = to_byte_buffer(batch["content"])
    row_idx, start, stop = _merge_ranges(batch["windows"], reach=length - 1)
    stop = stop + length - 1
    span_offsets = counts_to_offsets(np.bincount(row_idx, minlength=len(batch)))
    # Removing n spans from a text leaves n + 1 segments.
    segment_starts = np.sort(np.concatenate([offsets[:-1], offsets[row_idx] + stop]))
    segment_ends = np.sort(np.concatenate([offsets[1:], offsets[row_idx] + start]))
    segments = _slice_bytes(data, segment_starts, segment_ends)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays([start, stop], ["start", "stop"]),
                span_offsets,
            ),
            "kept": [
                b"".join(segments[first:end])
                for first, end in pairwise(span_offsets + np.arange(len(span_offsets)))
            ],
        }
    )
