import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clicktable.llm.corpus import get_tokenizer_path
from clicktable.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    best_fit,
    bin_count_lower_bound,
    pack_documents,
    pack_pieces,
)
from clicktable.llm.queries import TOKENIZER, packed_pieces
from clicktable.llm.tokens import Encoder
from clicktable.session import create_small_df
from tests.compare import rows_of, read_table_rows
from tests.llm.corpora import documents, make_edge_case_rows


def reference_packing(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, stop - capacity)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return pieces


def count_gapless_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_deduplicated_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(7)
    fragments = [
        *" \n\t\r\x0b\x1c\x85  　aé漢😀1.'",
        "  ",
        " the",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    token_ids, offsets = Encoder(get_tokenizer_path(name)).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_bin_count_lower_bound_never_exceeds_optimum():
    rng = np.random.default_rng(8)
    assignments = np.array(list(product(*map(range, range(1, 8)))))
    for _ in range(200):
        capacity = int(rng.integers(1, 30))
        lengths = np.sort(rng.integers(1, capacity + 1, 7))[::-1]
        is_feasible = (
            (assignments[:, None] == np.arange(7)[:, None]) @ lengths <= capacity
        ).all(axis=1)
        optimum = assignments[is_feasible].max(axis=1).min() + 1
        assert (
            lengths.sum() / capacity
            <= bin_count_lower_bound(lengths, capacity)
            <= optimum
        )
        assert optimum <= len(set(best_fit(lengths, capacity))) <= optimum + 1
    assert bin_count_lower_bound(np.full(100, 35), 100) == 50


def test_packing_matches_reference_on_documents_table(spark, small_dir):
    expected = reference_packing(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_dir, "documents")
        ],
        1024,
    )
    actual = rows_of(packed_pieces(spark, small_dir))
    expected_checksums = sorted((*row[:4], zlib.crc32(row[4])) for row in expected)
    assert sorted(tuple(row.values())[:5] for row in actual) == expected_checksums
    assert count_gapless_sequences(actual, 1024) <= 1.01 * math.ceil(
        sum(row[3] for row in expected) / 1024
    )


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(9)
    pieces_df = create_small_df(
        spark, [(rng.randint(1, 100),) for _ in range(2000)], "length long"
    )
    baseline, with_exchanges = (
        rows_of(pack_pieces(pieces_df, 100, 100, num_exchanges))
        for num_exchanges in (0, 2)
    )
    assert len(baseline) == len(with_exchanges) == 2000 and {0, 1} <= {
        row["gap"] for row in baseline
    }
    assert count_gapless_sequences(with_exchanges, 100) < count_gapless_sequences(
        baseline, 100
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [*make_edge_case_rows(0), (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(TOKENIZER), 2, 64
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], ID_TYPE)
        for row in rows_of(assemble_sequences(packed_df))
    }
    restored = [
        (
            *tuple(row.values())[:4],
            sequences[row["sequence_id"]][row["offset"] :][: row["length"]].tobytes(),
        )
        for row in rows_of(packed_df)
    ]
    assert sorted(restored, key=str) == sorted(reference_packing(rows, 64), key=str)
    assert pack_documents(
        documents(spark, []), get_tokenizer_path(TOKENIZER), 2
    ).isEmpty()
