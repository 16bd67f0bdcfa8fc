"""Serialization of Arrow tables into single binary values for shuffling.

Sorting and converting millions of short vectors row by row costs more than computing them. Vectors with the same
source and destination task are therefore batched into one compressed packet.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from math import prod

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.types import is_fixed_size_list, is_floating, is_integer, is_list
from pyspark import RDD
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, Row, SparkSession

from clicktable.session import get_rows_per_block
from clicktable.sources.storage import ship_package

ADDRESS_COL = "_address"
PACKET_SCHEMA = f"{ADDRESS_COL} int, kind string, content binary"
ROWS_KIND = "rows"

_PACKET_ARROW_SCHEMA = pa.schema(
    {ADDRESS_COL: pa.int32(), "kind": pa.string(), "content": pa.binary()}
)

# A packet starts with its section count, then each section's shape: rows, values per row and bytes per value.
_HEADER = struct.Struct("<I")
_SHAPE = struct.Struct("<QIB")

# Smaller buffers are not worth the overhead of a separate section.
_MIN_SECTION_SIZE = 1024

# Keys are sent sorted, so delta-encoded codes take fewer bits than raw codes.
_CODE_DELTA_COL = "_code_gap"

# A task receives tables grouped by kind and emits (address, kind, table) tuples.
IncomingPackets = dict[str, list[pa.Table]]
OutgoingPackets = Iterator[tuple[int, str, pa.Table]]


def partition_table(
    table: pa.Table, partition_ids: np.ndarray
) -> Iterator[tuple[int, pa.Table]]:
    """Split a table into (partition ID, rows) pairs in ascending ID order, preserving row order within each."""
    order = np.argsort(partition_ids, kind="stable")
    distinct_ids, offsets = np.unique(partition_ids[order], return_index=True)
    return zip(
        distinct_ids.tolist(),
        map(table.combine_chunks().take, np.split(order, offsets[1:])),
    )


def pack(kind: str, partitions: Iterable[tuple[int, pa.Table]]) -> pa.Table:
    """Serialize each (address, table) pair into one packet."""
    packets = [
        {ADDRESS_COL: address, "kind": kind, "content": _encode(kind, table)}
        for address, table in partitions
    ]
    return pa.Table.from_pylist(packets, _PACKET_ARROW_SCHEMA)


def unpack(payloads: Iterable[bytes | pa.Buffer]) -> list[pa.Table]:
    return [_decode(pa.py_buffer(payload)) for payload in payloads]


def _encode(kind: str, table: pa.Table) -> bytes:
    """Serialize a table. Each column's byte planes are compressed separately, as values tend to share high bytes."""
    if kind != ROWS_KIND and "code" in table.column_names:
        deltas = pa.array(np.diff(table["code"].to_numpy(), prepend=0))
        table = table.set_column(
            table.column_names.index("code"), _CODE_DELTA_COL, deltas
        )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, table.schema) as writer:
        writer.write_table(table)
    sections = list(_iter_sections(kind, stream.getvalue()))
    planes = (
        np.ascontiguousarray(plane) for section in sections for plane in section.T
    )
    frames = (pa.compress(plane, "zstd", asbytes=True) for plane in planes)
    return b"".join(
        [
            _HEADER.pack(len(sections)),
            *(_SHAPE.pack(*section.shape) for section in sections),
            *frames,
        ]
    )


def _iter_sections(kind: str, stream: pa.Buffer) -> Iterator[np.ndarray]:
    """Yield an entire Arrow stream as consecutive byte sections. Numeric buffers are shaped (row, value, byte)."""
    raw_bytes = np.frombuffer(stream, np.uint8)
    offset = 0
    for batch in pa.ipc.open_stream(stream):
        for column in batch.columns:
            for buffer, shape in _iter_numeric_buffers(kind, column):
                start = buffer.address - stream.address
                size = prod(shape)
                if _MIN_SECTION_SIZE <= size <= buffer.size and offset <= start < len(
                    raw_bytes
                ):
                    if offset < start:
                        yield raw_bytes[offset:start, None, None]
                    offset = start + size
                    yield raw_bytes[start:offset].reshape(shape)
    yield raw_bytes[offset:, None, None]


def _iter_numeric_buffers(
    kind: str, column: pa.Array
) -> Iterator[tuple[pa.Buffer, tuple[int, int, int]]]:
    """Yield a column's numeric buffers and shapes. Floats in row packets repeat as whole values, so they are skipped."""
    num_rows = len(column)
    values = (
        column.values
        if is_list(column.type) or is_fixed_size_list(column.type)
        else column
    )
    if num_rows and is_list(column.type):
        yield column.buffers()[1], (num_rows + 1, 1, 4)
    if (
        num_rows
        and len(values)
        and (
            is_integer(values.type) or (kind != ROWS_KIND and is_floating(values.type))
        )
    ):
        yield values.buffers()[1], (
            num_rows,
            len(values) // num_rows,
            values.type.byte_width,
        )


def _decode(payload: pa.Buffer) -> pa.Table:
    frames_offset = _HEADER.size + _HEADER.unpack_from(payload)[0] * _SHAPE.size
    shapes = list(_SHAPE.iter_unpack(payload[_HEADER.size : frames_offset]))
    *section_offsets, total_size = accumulate(map(prod, shapes))
    plane_bytes = np.frombuffer(
        pa.decompress(payload[frames_offset:], total_size, "zstd"), np.uint8
    )
    raw_bytes = np.empty(total_size, np.uint8)
    for shape, planes, section in zip(
        shapes,
        np.split(plane_bytes, section_offsets),
        np.split(raw_bytes, section_offsets),
    ):
        for target, plane in zip(section.reshape(shape).T, planes.reshape(shape[::-1])):
            target[:] = plane
    table = pa.ipc.open_stream(pa.py_buffer(raw_bytes)).read_all()
    if _CODE_DELTA_COL in table.column_names:
        table = table.set_column(
            table.column_names.index(_CODE_DELTA_COL),
            "code",
            pa.array(np.cumsum(table[_CODE_DELTA_COL].to_numpy())),
        )
    return table


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack rows by ``_address`` within each partition, about one block at a time, without a shuffle."""
    ship_package(df.sparkSession)
    rows_per_block = get_rows_per_block(df.sparkSession)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, rows_per_block):
            yield from pack(
                ROWS_KIND,
                partition_table(
                    block.drop_columns(ADDRESS_COL), block[ADDRESS_COL].to_numpy()
                ),
            ).to_batches()

    return df.mapInArrow(pack_blocks, PACKET_SCHEMA)


def _blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    pending_batches = []
    for batch in filter(len, batches):
        pending_batches.append(batch)
        if sum(map(len, pending_batches)) >= rows_per_block:
            yield pa.Table.from_batches(pending_batches)
            pending_batches = []
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def group_into_inboxes(packets_df: DataFrame, num_partitions: int) -> RDD:
    """Return one inbox (list of packets) for each address below ``num_partitions``.

    Each packet must already be in the partition whose ID equals its address.
    """
    packets_rdd = packets_df.rdd
    return (
        packets_rdd
        if packets_rdd.getNumPartitions()
        else packets_rdd.context.parallelize([], num_partitions)
    ).glom()


def shuffle_to_inboxes(packets_df: DataFrame, num_partitions: int) -> RDD:
    """Repartition packets by address and group them into inboxes."""
    return group_into_inboxes(
        packets_df.repartitionById(num_partitions, ADDRESS_COL), num_partitions
    )


def process_inboxes(
    spark: SparkSession,
    handler: Callable[[int, IncomingPackets], OutgoingPackets],
    inboxes: RDD,
    extra_inboxes: RDD | None = None,
) -> DataFrame:
    """Return the packets ``handler`` emits for each non-empty inbox. ``extra_inboxes`` is zipped in without a shuffle."""

    def process_inbox(packets: list[Row]) -> Iterator[tuple[int, str, bytes]]:
        tables_by_kind = defaultdict(list)
        for packet in packets:
            tables_by_kind[packet.kind] += unpack([packet.content])
        for address, kind, table in handler(packets[0][ADDRESS_COL], tables_by_kind):
            yield address, kind, _encode(kind, table)

    merged_inboxes = (
        inboxes
        if extra_inboxes is None
        else inboxes.zip(extra_inboxes).map(lambda pair: pair[0] + pair[1])
    )
    return spark.createDataFrame(
        merged_inboxes.filter(len).flatMap(process_inbox),
        PACKET_SCHEMA,
        verifySchema=False,
    )


@contextmanager
def worker_errors() -> Iterator[None]:
    """Unwrap a Python worker's error and re-raise it as PythonException, as a DataFrame action would."""
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception.getCause()
        while (
            cause is not None and cause.getClass().getSimpleName() != "PythonException"
        ):
            cause = cause.getCause()
        if cause is None:
            raise
        raise PythonException(cause.getMessage()) from None
