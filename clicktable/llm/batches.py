"""Utilities for processing Arrow batches in Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from clicktable.sources.storage import ship_package

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at 8 MB unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch of ``df`` and flatten the results."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: chain.from_iterable(map(func, filter(len, batches))), schema
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(count)`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices by total size. A slice may exceed ``limit`` by less than its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(counts_to_offsets(sizes)[:-1] // limit))
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and offsets; the inverse of ``to_byte_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. Per-word operations run once per ``distinct`` entry."""

    distinct: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_idx = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        vocabulary = encoded.dictionary.cast(pa.binary())
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum word values for each text, given one value per distinct word."""
        return np.bincount(self.text_no, values[self.codes], len(self.per_text)).astype(
            np.float64
        )

    def tally(
        self, group_ids: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> tuple:
        """Count the selected words by group, given one group id per text. Return group ids, words and counts."""
        pairs = (
            group_ids[self.text_no[selection]].astype(np.int64) << 32
            | self.codes[selection]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, self.distinct.take(pairs & 0xFFFFFFFF), counts
