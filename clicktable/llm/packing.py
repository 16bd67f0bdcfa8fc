"""Pack tokenized documents into training sequences using best-fit decreasing, checked against lower bounds.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual feasible functions
give a lower bound on its sequence count; a partition that reaches the bound is optimal. Underfilled sequences from the
other partitions are reshuffled and repacked. A repacking is accepted only if it does not use more sequences.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.llm.batches import (
    to_string_array,
    concat_aranges,
    map_batches,
    counts_to_offsets,
    run_offsets,
)
from clicktable.llm.corpus import text_or_empty
from clicktable.llm.tokens import Encoder
from clicktable.sources.storage import materialize

ID_TYPE = np.dtype("<u4")

_NUM_DUAL_FEASIBLE_FUNCTIONS = 32
_PLACEMENT_SCHEMA = "piece_id long, length long, sequence_id long, offset long, is_loose boolean, gap long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize, chunk and pack ``docs``, returning the columns of ``chunk_documents`` and ``pack_pieces``."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_path, end_id, capacity), capacity
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids`` (little-endian uint32). Null or empty text produces just ``end_id``. Every row is processed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, partial(_chunk_batch, encoder, end_id, capacity), schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 1 << 14,
    max_reshuffles: int = 2,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, reshuffling at most ``max_reshuffles`` times.

    ``gap`` is the number of sequences by which the piece's final partition exceeded its lower bound; 0 proves that
    partition optimal. Packing uses only the lengths. Piece ids are checkpointed first and break ties between equal
    lengths, so task retries are deterministic.
    """
    pieces = materialize(pieces.withColumn("piece_id", F.monotonically_increasing_id()))
    singleton_placement = {
        "sequence_id": F.col("piece_id"),
        "offset": F.lit(0).cast("long"),
        "gap": F.lit(0).cast("long"),
    }
    full_pieces = pieces.filter(F.col("length") == capacity)
    short_pieces = pieces.filter(F.col("length") < capacity)
    pending, finalized = (
        materialize(short_pieces.select("piece_id", "length")).withColumns(
            singleton_placement
        ),
        [],
    )
    for iteration in range(max_reshuffles + 1):
        num_partitions = math.ceil(pending.count() / pieces_per_partition)
        if not num_partitions:
            break
        partitioned = pending.withColumn(
            "partition",
            F.pmod(F.xxhash64("sequence_id", F.lit(iteration)), num_partitions),
        )
        packed = materialize(
            partitioned.groupBy("partition").applyInArrow(
                lambda table: _repack_partition(table, capacity), _PLACEMENT_SCHEMA
            )
        )
        finalized.append(packed.filter("NOT is_loose"))
        pending = packed.filter("is_loose")
        if num_partitions == 1:
            break
    placements = reduce(
        DataFrame.union,
        (df.select("piece_id", *singleton_placement) for df in [*finalized, pending]),
    )
    return (
        short_pieces.join(placements, "piece_id")
        .unionByName(full_pieces.withColumns(singleton_placement))
        .drop("piece_id")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, in order, to the fullest bin it fits in. A bin's id is the index of its first item."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bin_ids = []
    for item_idx, length in enumerate(lengths.tolist()):
        # Bit r of ``free_space_mask`` is set while some bin has a remaining capacity of exactly r.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_idx
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins, using the dual feasible functions of Fekete and Schepers.

    These functions rescale items so that any feasible bin stays feasible. Here, items below a threshold map to 0
    and items that leave less free space than it map to a full bin; the rest are unchanged or rounded by a step function.
    """
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    large_cutoffs = capacity + 1 - thresholds
    num_large = len(lengths) - counts_to_offsets(counts)[large_cutoffs]

    def compute_bound(scaled_sizes: np.ndarray) -> int:
        prefix_sums = counts_to_offsets(counts * scaled_sizes)
        return int(
            (
                num_large
                - (prefix_sums[thresholds] - prefix_sums[large_cutoffs])
                // scaled_sizes[capacity]
            ).max()
        )

    def apply_step_function(num_steps: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        return np.where(remainder == 0, sizes * num_steps, quotient * capacity)

    return max(
        compute_bound(sizes),
        *(
            compute_bound(apply_step_function(k))
            for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)
        ),
    )


def _chunk_batch(
    encoder: Broadcast, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    token_ids, offsets = encoder.value.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row_idx = np.repeat(np.arange(len(batch)), piece_counts)
    piece_idx = concat_aranges(piece_counts)
    stop = token_counts[row_idx] - capacity * (piece_counts[row_idx] - 1 - piece_idx)
    length = np.minimum(stop, capacity)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": stop - length,
            "length": length,
            "ids": to_string_array(
                token_ids.view(np.uint8), counts_to_offsets(length) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences and compute the gap between the result and the lower bound."""
    partition = partition.sort_by([("length", "descending"), ("piece_id", "ascending")])
    piece_ids = partition["piece_id"].to_numpy()
    lengths = partition["length"].to_numpy()
    _, first_idx, inverse_idx = np.unique(
        partition["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    bin_ids = min(
        best_fit(lengths, capacity),
        first_idx[inverse_idx],
        key=lambda assignment: len(np.unique(assignment)),
    )
    order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[order]
    token_offsets = counts_to_offsets(lengths[order])
    bounds = run_offsets(bin_ids)
    gap = len(bounds) - 1 - bin_count_lower_bound(lengths, capacity)
    return pa.table(
        {
            "piece_id": piece_ids[order],
            "length": lengths[order],
            "sequence_id": piece_ids[bin_ids],
            "offset": token_offsets[:-1]
            - token_offsets[bounds[:-1]].repeat(np.diff(bounds)),
            "is_loose": (gap > 0)
            & (np.diff(token_offsets[bounds]) < capacity).repeat(np.diff(bounds)),
            "gap": np.full(len(order), gap),
        }
    )
