import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clicktable.llm.batches import to_byte_buffer
from clicktable.llm.queries import repeated_substrings
from clicktable.llm.run_index import RunLengthIndex, build_suffix_array
from clicktable.llm.substring_dedup import remove_repeated_substrings
from tests.compare import read_table_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    texts_by_id,
)


def brute_force_substring_dedup(
    texts: dict[int, str], min_length: int
) -> dict[int, dict]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = text.encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(content[start : start + min_length])
        result[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(content),
            "removed": [
                {"start": run.start(), "stop": run.end()}
                for run in re.finditer(b"\1+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            ),
        }
    return result


def test_index_flags_previously_seen_substrings():
    rng = random.Random(5)
    for _ in range(300):
        alphabets = [b"\0a\xff"[: rng.randint(1, 3)] for _ in range(5)]
        passages = [
            bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for alphabet in alphabets
        ]
        passages, length = rng.choices(passages, k=rng.randint(1, 7)), rng.randint(1, 8)
        windows = [
            passage[start : start + length]
            for passage in passages
            for start in range(len(passage))
        ]
        expected = [
            len(window) == length and window in windows[:position]
            for position, window in enumerate(windows)
        ]
        assert (
            RunLengthIndex(*to_byte_buffer(pa.array(passages)))
            .starts_earlier(length)
            .tolist()
            == expected
        )


def test_duplicate_texts_add_few_index_runs():
    single_index, duplicated_index = (
        RunLengthIndex(*to_byte_buffer(pa.array([generate_text(1, 150)] * copies)))
        for copies in (1, 50)
    )
    assert len(duplicated_index.run_starts) < len(single_index.run_starts) + 60


def test_suffix_array_handles_symbols_too_wide_to_pack():
    text = [*(np.random.default_rng(0).integers(1, 4, 200) << 28).tolist(), 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_dedup_matches_brute_force_on_documents_table(spark, tiny_dir):
    expected = brute_force_substring_dedup(
        {row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")},
        100,
    )
    assert sorted(map(tuple, repeated_substrings(spark, tiny_dir).collect())) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in map(
            dict.values, expected.values()
        )
    ]


@pytest.mark.parametrize(("length", "block_bytes"), [(30, 2000), (3, 20_000)])
def test_dedup_handles_skew_periodic_text_and_edge_cases_in_small_blocks(
    spark, as_if_large, length, block_bytes
):
    passage = generate_text(1, 40)
    phrase = generate_text(2, 4)
    snippets = {doc_id: passage if doc_id % 3 else phrase for doc_id in range(-5, 300)}
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 5, 'ab')} {snippet} {generate_text(1000 + doc_id, 3, 'ab')}",
        )
        for doc_id, snippet in snippets.items()
    ]
    rows += [
        (400, "ab" * 16),
        (401, "é" * 900),
        (402, passage[:20]),
        (403, passage[20:]),
        *make_edge_case_rows(500),
    ]
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows), length, block_bytes
    )
    assert collect_by_id(deduplicated_df) == brute_force_substring_dedup(
        texts_by_id(rows), length
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_dedup_handles_empty_or_null_input(spark, rows):
    assert collect_by_id(
        remove_repeated_substrings(documents(spark, rows))
    ) == brute_force_substring_dedup(texts_by_id(rows), 100)
