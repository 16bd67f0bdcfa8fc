"""Distributed merge rounds of any size, each run as four stages separated by shuffles.

Workers that run in the same task form a worker group (*team*), and embeddings are partitioned by key into *shards*.
Each team requests the distinct ids in its rows, the shards return the embeddings, the team's workers train
sequentially, and the shards aggregate the teams' partial sums. Sums use double precision, so the result does not
depend on how workers are grouped.

Only requests, responses and partial sums are shuffled. Rows and shards stay in their existing partitions.
Most ids are rare, and a worker that uses an id only once never reads its updated value. The update is therefore
deferred: the optimizer state stays on the shard, which receives the gradient and applies the worker's optimizer step.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktable.models.blocks import BLOCK_COLUMN, KEY_COLUMNS
from clicktable.sources.storage import (
    delete_checkpoint,
    materialize,
    with_shuffle_cleanup,
    ship_package,
)
from clicktable.training import merging, packets
from clicktable.training.merging import (
    KeyedAccumulator,
    union_distinct_keys,
    sort_by_key,
    extract_matrix,
    find_key_indices,
    append_matrix_column,
)
from clicktable.training.packets import (
    ADDRESS_COL,
    PACKET_SCHEMA,
    ROWS_KIND,
    IncomingPackets,
    OutgoingPackets,
    shuffle_to_inboxes,
    process_inboxes,
    partition_table,
)
from clicktable.training.worker import DEFERRED, PENALIZED_TO_COL, MergeAssignment

_ENTRIES = "entries"
_REQUEST = "request"
_ANSWER = "answer"
_EMBEDDINGS = "embeddings"
_NETWORK = "network"

# For each shard entry, the final step of the most recent merge round that updated it.
_CHANGED_AT_COL = "changed_at"

# Above this many uses per team, an embedding's gradients are larger than its optimizer state and partial sums.
_MAX_DEFERRED_USES = 6

# Take codes modulo a prime first so that patterned codes, such as multiples of ten, spread across all shards.
_PRIME = 1_000_003


def shard_id_expr(shards: int) -> Column:
    return F.expr(f"INT(pmod(pmod(code, {_PRIME}) + table, {shards}))")


class EmbeddingShards:
    """Sharded embeddings for one chunk of rows, checkpointed between merge rounds as one packet per shard.

    Each row of ``embeddings_df`` must have an ``_address`` that identifies one of the ``count`` shards.
    """

    def __init__(
        self, embeddings_df: DataFrame, count: int, assignment: MergeAssignment
    ):
        def pack_shard(shard_rows: pa.Table) -> pa.Table:
            entries = assignment.entries(shard_rows).append_column(
                _CHANGED_AT_COL, pa.repeat(0, len(shard_rows))
            )
            return packets.pack(
                _ENTRIES, [(shard_rows[ADDRESS_COL][0].as_py(), entries)]
            )

        ship_package(embeddings_df.sparkSession)
        packets_df = (
            embeddings_df.groupBy(ADDRESS_COL)
            .applyInArrow(pack_shard, PACKET_SCHEMA)
            .repartitionById(count, ADDRESS_COL)
        )
        self._packets = materialize(with_shuffle_cleanup(packets_df))
        self._count = count
        self._assignment = assignment
        self._columns = dict(embeddings_df.drop(ADDRESS_COL).dtypes)
        self._merged_to = self._taken_to = 0

    def _of_kind(self, kind: str) -> DataFrame:
        return self._packets.filter(F.col("kind") == kind)

    def merge(
        self,
        packed_df: DataFrame,
        num_teams: int,
        assignment: MergeAssignment,
        network: tuple,
        last_step: int,
    ) -> np.ndarray | None:
        """Train each team on its packed rows, update the embeddings, and return the mean network update."""
        spark = packed_df.sparkSession
        shards = self._count
        network_broadcast = spark.sparkContext.broadcast(network)
        with packets.worker_errors():
            entries = packets.group_into_inboxes(self._of_kind(_ENTRIES), shards)
            rows = shuffle_to_inboxes(packed_df, num_teams)
            requests = shuffle_to_inboxes(
                process_inboxes(
                    spark, partial(_request_embeddings, assignment, shards), rows
                ),
                shards,
            )
            responses = shuffle_to_inboxes(
                process_inboxes(
                    spark, partial(_serve_embeddings, assignment), entries, requests
                ),
                num_teams,
            )
            updates = shuffle_to_inboxes(
                process_inboxes(
                    spark,
                    partial(_train_worker_group, assignment, shards, network_broadcast),
                    rows,
                    responses,
                ),
                shards,
            )
            merged_df = materialize(
                process_inboxes(
                    spark,
                    partial(_merge_shard_updates, assignment, last_step),
                    entries,
                    updates,
                )
            )
        updates.cleanShuffleDependencies()
        network_broadcast.destroy()
        self.discard()
        self._packets, self._merged_to = merged_df, last_step
        network_chunks = packets.unpack(
            packet.content for packet in self._of_kind(_NETWORK).collect()
        )
        return (
            extract_matrix(sort_by_key(pa.concat_tables(network_chunks))).ravel()
            if network_chunks
            else None
        )

    def apply_to_blocks(
        self,
        packed_df: DataFrame,
        num_blocks: int,
        work: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``work(rows, embeddings)`` to each block and return the checkpointed result.

        ``embeddings`` holds the values for the block's ids that exist in the shards. ``packed_df`` must already be
        partitioned by block. Neither the rows nor the shards are shuffled.
        """
        spark = packed_df.sparkSession
        shards = self._count
        assignment = self._assignment
        with packets.worker_errors():
            entries = packets.group_into_inboxes(self._of_kind(_ENTRIES), shards)
            rows = packets.group_into_inboxes(packed_df, num_blocks)
            requests = shuffle_to_inboxes(
                process_inboxes(
                    spark, partial(_request_values, assignment, shards), rows
                ),
                shards,
            )
            responses = shuffle_to_inboxes(
                process_inboxes(
                    spark, partial(_serve_values, assignment), entries, requests
                ),
                num_blocks,
            )
            results = process_inboxes(
                spark, partial(_apply_to_block, assignment, work), rows, responses
            )
            checkpoint = materialize(results.mapInArrow(_unpack_batches, schema))
        responses.cleanShuffleDependencies()
        return checkpoint

    def take_changes(self) -> DataFrame | None:
        """Return the embeddings changed since the last call. Consume the result before the next merge round."""
        since_step, self._taken_to = self._taken_to, self._merged_to
        if since_step == self._merged_to:
            return None
        assignment = self._assignment
        column_names = list(self._columns)

        def filter_changed(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entries in packets.unpack(
                    content.as_buffer() for content in batch["content"]
                ):
                    changed_rows = assignment.stored(
                        entries.filter(pc.greater(entries[_CHANGED_AT_COL], since_step))
                    )
                    yield from changed_rows.select(column_names).to_batches()

        return self._of_kind(_ENTRIES).mapInArrow(
            filter_changed, ", ".join(map(" ".join, self._columns.items()))
        )

    def discard(self) -> None:
        """Delete the shards' checkpoint."""
        delete_checkpoint(self._packets)


def _route_to_shards(kind: str, table: pa.Table, shards: int) -> OutgoingPackets:
    for shard, partition in partition_table(
        table, (table["code"].to_numpy() % _PRIME + table["table"].to_numpy()) % shards
    ):
        yield shard, kind, partition


def _request_embeddings(
    assignment: MergeAssignment, shards: int, team: int, received: IncomingPackets
) -> OutgoingPackets:
    keys = merging.count_key_usage(
        assignment.layout, pa.concat_tables(received[ROWS_KIND])
    )
    use_counts = keys["uses"].to_numpy()
    worker_counts = keys["workers"].to_numpy()
    is_deferred = (
        (use_counts == worker_counts)
        & (use_counts <= _MAX_DEFERRED_USES)
        & (not assignment.step)
    )
    keys = keys.select(KEY_COLUMNS).append_column(DEFERRED, pa.array(is_deferred))
    return _route_to_shards(
        _REQUEST, keys.append_column("team", pa.repeat(team, len(keys))), shards
    )


def _resize_entries(entries: pa.Table, width: int) -> pa.Table:
    """Truncate or zero-pad the ``numbers`` column to ``width``."""
    vectors = extract_matrix(entries)[:, :width]
    return append_matrix_column(
        entries.drop_columns("numbers"),
        np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))),
    )


def _serve_embeddings(
    assignment: MergeAssignment, shard: int, received: IncomingPackets
) -> OutgoingPackets:
    entries = received[_ENTRIES][0].drop_columns(_CHANGED_AT_COL)
    for keys in received[_REQUEST]:
        team = keys["team"][0].as_py()
        indices = find_key_indices(keys, entries)
        is_deferred = keys[DEFERRED].to_numpy()
        yield team, _ANSWER, entries.take(indices[~is_deferred])
        yield team, DEFERRED, _resize_entries(
            entries.take(indices[is_deferred]), assignment.layout.width
        )


def _request_values(
    assignment: MergeAssignment, shards: int, block: int, received: IncomingPackets
) -> OutgoingPackets:
    keys = merging.get_used_keys(
        assignment.layout, pa.concat_tables(received[ROWS_KIND])
    )
    return _route_to_shards(
        _REQUEST, keys.append_column(BLOCK_COLUMN, pa.repeat(block, len(keys))), shards
    )


def _serve_values(
    assignment: MergeAssignment, shard: int, received: IncomingPackets
) -> OutgoingPackets:
    for entries in received[_ENTRIES]:
        for keys in received[_REQUEST]:
            candidates = entries.select([*KEY_COLUMNS, "numbers"]).take(
                np.minimum(find_key_indices(keys, entries), len(entries) - 1)
            )
            matches = candidates.filter(
                pc.and_(
                    *(
                        pc.equal(candidates[column], keys[column])
                        for column in KEY_COLUMNS
                    )
                )
            )
            if len(matches):
                yield keys[BLOCK_COLUMN][0].as_py(), _ANSWER, _resize_entries(
                    matches, assignment.layout.width
                )


def _apply_to_block(
    assignment: MergeAssignment, work: Callable, block: int, received: IncomingPackets
) -> OutgoingPackets:
    entries = pa.concat_tables(received[_ANSWER] or [assignment.entries(None)])
    yield block, ROWS_KIND, work(
        pa.concat_tables(received[ROWS_KIND]), assignment.stored(entries)
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in packets.unpack(
            content.as_buffer() for content in batch["content"]
        ):
            yield from table.to_batches()


def _train_worker_group(
    assignment: MergeAssignment,
    shards: int,
    network: Broadcast,
    team: int,
    received: IncomingPackets,
) -> OutgoingPackets:
    rows = pa.concat_tables(received[ROWS_KIND])
    full_entries, deferred_entries = (
        pa.concat_tables(received.pop(kind, [assignment.entries(None)]))
        for kind in (_ANSWER, DEFERRED)
    )
    deferred_entries = _resize_entries(
        deferred_entries, full_entries["numbers"].type.list_size
    ).select(full_entries.column_names)
    is_deferred = pa.array(
        np.repeat([False, True], [len(full_entries), len(deferred_entries)])
    )
    entries = sort_by_key(
        pa.concat_tables([full_entries, deferred_entries]).append_column(
            DEFERRED, is_deferred
        )
    )
    embedding_totals = KeyedAccumulator(sort_by_key(full_entries.select(KEY_COLUMNS)))
    network_totals = None
    deferred_grads = []
    del full_entries, deferred_entries
    for _, worker_rows in partition_table(rows, rows[BLOCK_COLUMN].to_numpy()):
        worker_entries = entries.take(
            find_key_indices(
                merging.get_used_keys(assignment.layout, worker_rows), entries
            )
        )
        update = assignment.report(worker_rows, worker_entries, *network.value)
        embedding_totals.add(update.keys, update.numbers)
        if update.deferred is not None:
            deferred_grads.append(update.deferred)
        keys, network_chunks = merging.split_network_chunks(update.network)
        network_totals = network_totals or KeyedAccumulator(keys)
        network_totals.add(keys, network_chunks)
    for kind, totals in ((_EMBEDDINGS, embedding_totals), (_NETWORK, network_totals)):
        for partial_sum in totals.parts():
            yield from _route_to_shards(kind, partial_sum, shards)
    if deferred_grads:
        yield from _route_to_shards(
            DEFERRED,
            sort_by_key(pa.concat_tables(deferred_grads, promote_options="permissive")),
            shards,
        )


def _merge_shard_updates(
    assignment: MergeAssignment, last_step: int, shard: int, received: IncomingPackets
) -> OutgoingPackets:
    if partial_sums := received[_NETWORK]:
        totals = _sum_by_key(union_distinct_keys(partial_sums), partial_sums)
        yield shard, _NETWORK, append_matrix_column(totals.keys, totals.means())
    for entries in received[_ENTRIES]:
        partial_sums = received[_EMBEDDINGS]
        deferred_grads = received[DEFERRED]
        if partial_sums or deferred_grads:
            totals = _sum_by_key(
                union_distinct_keys(partial_sums + deferred_grads), partial_sums
            )
            if deferred_grads:
                assignment.add_deferred(totals, deferred_grads, entries)
            entries = _update_entries(
                entries, totals.keys, assignment.merged(totals, entries), last_step
            )
        yield shard, _ENTRIES, entries


def _sum_by_key(keys: pa.Table, partial_sums: Sequence[pa.Table]) -> KeyedAccumulator:
    totals = KeyedAccumulator(keys)
    for partial_sum in partial_sums:
        totals.add(
            partial_sum, extract_matrix(partial_sum), partial_sum["workers"].to_numpy()
        )
    return totals


def _update_entries(
    entries: pa.Table, keys: pa.Table, merged_vectors: np.ndarray, last_step: int
) -> pa.Table:
    indices = find_key_indices(keys, entries)
    vectors = extract_matrix(entries).copy()
    vectors[indices] = merged_vectors
    for name in {_CHANGED_AT_COL, PENALIZED_TO_COL} & set(entries.column_names):
        steps = entries[name].to_numpy().copy()
        steps[indices] = last_step
        entries = entries.set_column(
            entries.column_names.index(name), name, pa.array(steps)
        )
    return append_matrix_column(entries.drop_columns("numbers"), vectors)
