import random
from os.path import commonprefix

import pytest

from clicktable.llm.line_dedup import remove_duplicate_lines
from clicktable.llm.queries import deduplicated_lines
from tests.compare import read_table_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    texts_by_id,
    tokenize_words,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    pos = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(texts: dict[int, str], max_edits: int) -> dict[int, str]:
    seen = set()

    def should_keep(line: str) -> bool:
        if not tokenize_words(line):
            return True
        is_new = not any(
            is_within_edit_distance(line, seen_line, max_edits) for seen_line in seen
        )
        seen.add(line)
        return is_new

    return {
        doc_id: "\n".join(filter(should_keep, text.split("\n")))
        for doc_id, text in sorted(texts.items())
    }


def apply_random_edit(line: str, rng: random.Random) -> str:
    pos = rng.randint(0, len(line))
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_matches_brute_force_with_edits_at_random_positions(spark, as_if_large, edits):
    rng, lines = random.Random(edits), []
    for length in [*range(30)] * 3:
        lines.append("".join(rng.choices("abcé 😀", k=length)))
        lines += [
            apply_random_edit(lines[-1], rng),
            apply_random_edit(
                apply_random_edit(apply_random_edit(lines[-1], rng), rng), rng
            ),
        ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    actual = collect_by_id(remove_duplicate_lines(documents(spark, rows), edits))
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == brute_force_line_dedup(dict(rows), edits)


def test_handles_edge_case_rows_and_shared_boilerplate(spark):
    rows = [
        (i, f"All rights reserved.\n\npage {i**3}\nown line {i} of {7919 * i}")
        for i in range(60)
    ]
    rows += make_edge_case_rows(100)
    longest = max(texts_by_id(rows).values(), key=len)
    rows += [(200, f"{longest[:90_000]}!{longest[90_000:]}"), (201, f"!{longest}!")]
    df = documents(spark, rows)
    result = remove_duplicate_lines(df)
    actual = collect_by_id(result)
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == brute_force_line_dedup(texts_by_id(rows), 1) | {100: None}
    assert (
        result.columns == df.columns
        and actual[1]["kept"] == [("extra", 1)]
        and actual[200]["text"] == ""
    )
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_documents_table(spark, tiny_dir):
    expected = brute_force_line_dedup(
        {row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")},
        1,
    )
    actual = collect_by_id(deduplicated_lines(spark, tiny_dir))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert any(row["n_removed"] for row in actual.values())
