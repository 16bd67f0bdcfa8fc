"""Tests for file-based jobs, the CLI and version publishing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicktable.cli import main
from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.jobs.scoring import evaluate_checkpoint
from clicktable.plans import raw_logs
from clicktable.sources.tables import read_table, table_path
from clicktable.sources.versions import MAX_CHAIN_LENGTH, VersionStore
from tests.compare import rows_of, run_sql, read_table_rows


@pytest.fixture
def raw_folder(awkward_dir, tmp_path):
    """Write impression_lines as raw text files and return their glob. The training file must be read first."""
    lines = sorted(
        read_table_rows(awkward_dir, "impression_lines"),
        key=lambda line: line["line_id"],
    )
    for subdir, file_name in (("1", "train.txt"), ("2", "test.txt")):
        (tmp_path / "raw" / subdir).mkdir(parents=True)
        text = "".join(
            line["raw_line"] + "\n" for line in lines if line["file_name"] == file_name
        )
        (tmp_path / "raw" / subdir / file_name).write_text(text)
    return f"{tmp_path}/raw/*"


def test_rerunning_ingest_replaces_outputs(spark, awkward_dir, raw_folder, tmp_path):
    for _ in range(2):
        main(["ingest", raw_folder, f"{tmp_path}/out"])
    latest = VersionStore(spark, f"{tmp_path}/out").latest()
    valid_df = latest.read("impressions")
    quarantine_df = latest.read("quarantine")
    lines = {
        line["line_id"]: line["raw_line"]
        for line in read_table_rows(awkward_dir, "impression_lines")
    }
    assert valid_df.columns == [
        "line_id",
        "file_name",
        "label",
        *DENSE_COLUMNS,
        *SPARSE_COLUMNS,
    ]
    assert sorted(
        row.line_id for row in valid_df.collect() + quarantine_df.collect()
    ) == sorted(lines)
    assert all(row.raw_line == lines[row.line_id] for row in quarantine_df.collect())
    assert {row.reason for row in quarantine_df.collect()} == {
        "field_count",
        "label",
        "counter",
    }


def test_export_preserves_line_order(
    awkward_dir, raw_folder, tmp_path, as_if_large, capsys
):
    main(["export", raw_folder, f"{tmp_path}/out"])
    output_dir = Path(capsys.readouterr().out.strip())
    expected = run_sql(
        f"{raw_logs.EXPORT_ENCODED_FILES_SQL} ORDER BY line_id", awkward_dir
    )
    for split in ("train", "test"):
        exported_text = "".join(
            part.read_text() for part in sorted((output_dir / split).glob("part-*"))
        )
        assert exported_text.splitlines() == [
            row["encoded"] for row in expected if row["file_name"] == f"{split}.txt"
        ]


def test_versions_store_deltas_between_full_snapshots(spark, tmp_path):
    store = VersionStore(spark, tmp_path, keep=MAX_CHAIN_LENGTH + 1)
    expected = {}
    row_counts = []
    for i in range(MAX_CHAIN_LENGTH + 4):
        keys = range(100) if i == 0 else range(i % 3, 101, 50)
        changes_df = spark.range(keys.start, keys.stop, keys.step, 1).withColumn(
            "value", F.lit(i)
        )
        store.write_changes(draft := store.draft(), "weights", changes_df, ["id"])
        row_counts.append(pq.read_table(store.publish(draft).path("weights")).num_rows)
        expected |= dict.fromkeys(keys, i)
    assert dict(store.latest().read("weights").collect()) == expected
    assert [i for i, row_count in enumerate(row_counts) if row_count > 3] == [
        0,
        MAX_CHAIN_LENGTH + 1,
    ]


def test_train_stream_processes_stored_messages_once(spark, tiny_dir, tmp_path):
    for _ in range(2):
        main(["train-stream", table_path(tiny_dir, "stream_messages"), str(tmp_path)])
    assert VersionStore(spark, f"{tmp_path}/model").latest().details["steps"] == 1


def test_only_complete_versions_are_visible(spark, tmp_path):
    store = VersionStore(spark, f"{tmp_path}/store")
    assert store.latest() is None
    store.save({"weights": spark.range(1), "state": spark.range(1)}, epoch=1)
    with pytest.raises(Exception, match="staged stop"):
        store.save(
            {
                "weights": spark.range(2),
                "state": spark.sql("SELECT INT(raise_error('staged stop')) AS id"),
            }
        )
    assert (store.latest().details, store.latest().read("weights").count()) == (
        {"epoch": 1},
        1,
    )

    reopened_store = VersionStore(spark, f"{tmp_path}/store")
    published = reopened_store.save(
        {"weights": spark.range(3), "state": spark.range(3)}, epoch=2
    )
    assert (store.latest().number, store.latest().read("state").count()) == (2, 3)
    with pytest.raises(ValueError, match="cannot be changed"):
        published.write(more=spark.range(1))


def test_ignores_partially_moved_version_directory(spark, tmp_path):
    store = VersionStore(spark, tmp_path)
    store.save({}, epoch=1)
    (tmp_path / "version-000002" / "weights").mkdir(parents=True)
    assert store.latest().details == {"epoch": 1}
    assert store.save({}, epoch=2).number == store.latest().number == 3


def test_retention_keeps_versions_from_earlier_runs(spark, tmp_path):
    VersionStore(spark, tmp_path).save({})
    store = VersionStore(spark, tmp_path, keep=2)
    for _ in range(4):
        store.save({})
    assert [version.number for version in store.versions()] == [5, 4, 1]
