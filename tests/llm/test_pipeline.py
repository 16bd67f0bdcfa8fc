import pytest

import corpus_pipeline
from clicktable.llm.corpus import DOCUMENT_COLUMNS
from tests.compare import rows_of, read_table_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_packing import count_gapless_sequences, reference_packing

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small_dir, "labels")
    }
    rows = [
        tuple(row.values())
        for row in read_table_rows(small_dir, "documents")
        if row["doc_id"] in labels
    ]
    longest_good_doc = max(
        (row for row in rows if labels[row[0]]), key=lambda row: len(row[1])
    )
    # Add a synthetic document, an exact duplicate, and a near-duplicate with different line wrapping.
    words = longest_good_doc[1].split()[::-1]
    original, rewrapped = (
        "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
        for n in (20, 33)
    )
    synthetic_rows = [
        (5000, original),
        (5001, original),
        (5002, rewrapped),
        *make_edge_case_rows(6000),
    ]
    docs_df = documents(
        spark,
        rows + [(*row, None, None, None) for row in synthetic_rows],
        DOCUMENT_SCHEMA,
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS or not outputs
        stage(spark, docs_df, small_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = rows_of(docs_df)
    ids_by_stage = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in outputs.items()
    }

    assert sum(
        (doc_id in ids_by_stage["quality_classifier"]) == bool(label)
        for doc_id, label in labels.items()
    ) > 0.97 * len(labels)
    retained_ids = [
        {5000, 5001, 5002} & set(stage_ids) for stage_ids in ids_by_stage.values()
    ]
    assert retained_ids[:3] == [{5000, 5001, 5002}, {5000, 5002}, {5000}]
    lines = [
        line
        for row in outputs["line_dedup"]
        for line in row["text"].split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) and all(
        row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"]
    )
    assert set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["near_dedup"])
    assert len(ids_by_stage["source_mixing"]) > 1.3 * len(ids_by_stage["near_dedup"])
    expected = reference_packing(
        [(row["doc_id"], row["text"]) for row in outputs["source_mixing"]], 1024
    )
    assert sorted(tuple(row.values())[:5] for row in outputs["packing"]) == sorted(
        expected
    )
    assert count_gapless_sequences(outputs["packing"], 1024)


@pytest.mark.parametrize(
    ("name", "ids", "rows"),
    [
        ("quality_classifier", {2, 3, 4, 5, 6, None}, [7]),
        ("line_dedup", {3, 4, 5, 6}, [4]),
        ("near_dedup", set(range(7)), [7]),
        ("source_mixing", set(range(7)), range(7, 14)),
        (
            "packing",
            {*range(7), None},
            [len(reference_packing(make_edge_case_rows(0), 1024))],
        ),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, ids, rows):
    documents(spark, [(3, None), (None, 1)], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = documents(
        spark,
        [(*row, None, None, None) for row in make_edge_case_rows(0)],
        DOCUMENT_SCHEMA,
    )
    actual = rows_of(dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)))
    assert {row["doc_id"] for row in actual} == ids and len(actual) in rows
    assert name == "packing" or tuple(actual[0]) == DOCUMENT_COLUMNS


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    documents(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert spark.read.parquet(f"{tmp_path}/sequences").isEmpty()
