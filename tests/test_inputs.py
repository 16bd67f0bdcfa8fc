"""Tests for feature layouts, input assembly and pooling options."""

import pytest

from clicktable.features import HISTORY, DenseFeature, ListFeature, SparseFeature
from clicktable.operators import catalog, embeddings
from clicktable.plans import inputs
from clicktable.plans.stored import load_feature_set
from clicktable.session import create_small_df
from clicktable.sources.tables import SCHEMAS, table_path
from tests.compare import assert_same_rows, read_table_rows


def _reference_layout(declarations: list[dict]) -> list[dict]:
    entries: dict[tuple, dict] = {}
    end_offsets: dict[str, int] = {}
    invalid_sets = {
        row["feature_set"]
        for row in declarations
        if row["kind"] not in catalog.FEATURE_KINDS
    }

    def add_entry(feature_set, name, kind, width):
        if name is None or (feature_set, name) in entries:
            return False
        start = end_offsets.get(feature_set, 0)
        end_offsets[feature_set] = start + width
        values = (feature_set, name, kind, start, start + width)
        entries[feature_set, name] = dict(
            zip(("feature_set", "feature", "kind", "start_pos", "end_pos"), values)
        )
        return True

    for row in sorted(declarations, key=lambda row: row["decl_id"]):
        width = 1 if row["kind"] == "sparse" else row["width"] or 1
        if (
            add_entry(row["feature_set"], row["feature"], row["kind"], width)
            and row["kind"] == "varlen"
        ):
            add_entry(row["feature_set"], row["length_name"], "length", 1)
    return [row for row in entries.values() if row["feature_set"] not in invalid_sets]


def test_catalog_layout_matches_reference(spark, tiny_dir):
    assert_same_rows(
        inputs.input_layout(spark, tiny_dir),
        _reference_layout(read_table_rows(tiny_dir, "feature_catalog")),
    )


def test_preserves_declared_embedding_dims(spark, tmp_path):
    declarations = [
        (1, "own", "user_id", "sparse", 100, 8, None, None),
        (2, "own", "hist_item", "varlen", 81, None, 20, None),
    ]
    create_small_df(spark, declarations, SCHEMAS["feature_catalog"]).write.parquet(
        table_path(tmp_path, "feature_catalog")
    )
    features = load_feature_set(spark, tmp_path, "own")
    assert [(feature.table, feature.dim) for feature in features] == [
        ("user_id", 8),
        ("item_id", 18),
    ]


def test_layout_handles_name_collisions(spark):
    declarations = [
        ("a", "varlen", 4, "n"),
        ("n", "varlen", 9, "m"),
        ("m", "dense", 2, "stray"),
        ("b", "varlen", None, "b"),
        ("A", "sparse", 7, "stray"),
        ("c", "varlen", 3, "m"),
    ]
    rows = [
        (decl_id, "set", name, kind, None, None, width, length_name)
        for decl_id, (name, kind, width, length_name) in enumerate(declarations)
    ]
    rows += [
        (8, "other", "a", "dense", None, None, 1, None),
        (9, "other", "b", "Sparse", None, None, 1, None),
    ]
    catalog_df = spark.createDataFrame(rows[::-1], SCHEMAS["feature_catalog"])
    assert_same_rows(
        catalog.input_layout(catalog_df),
        _reference_layout([row.asDict() for row in catalog_df.collect()]),
    )
    assert [
        tuple(row) for row in catalog.find_invalid_feature_sets(catalog_df).collect()
    ] == [("other", "Sparse")]


def test_flat_input_matches_layout(spark, tiny_dir):
    declarations = read_table_rows(tiny_dir, "feature_catalog")
    layout = _reference_layout(
        [row for row in declarations if row["feature_set"] == "sequence"]
    )
    expected = []
    for sample in read_table_rows(tiny_dir, "sequence_samples"):
        x = []
        for entry in layout:
            value = sample[entry["feature"]]
            x = (
                x
                + (value if isinstance(value, list) else [value])
                + [0] * entry["end_pos"]
            )[: entry["end_pos"]]
        expected.append({"sample_id": sample["sample_id"], "x": x})
    assert_same_rows(
        inputs.assemble_input_matrix(spark, tiny_dir), expected, tolerance=0
    )


def test_flat_input_truncates_pads_and_reports_missing_columns(spark):
    df = spark.sql(
        f"SELECT array(1, 2, 3) AS tags, 0.5D AS `unit price`, {2**53 - 1}L AS shop"
    )
    features = [
        SparseFeature("shop"),
        ListFeature("tags", width=2),
        DenseFeature("unit price", width=2),
    ]
    assert df.select(catalog.assemble_flat_input(df, features)).first()[0] == [
        2**53 - 1,
        1,
        2,
        0.5,
        0,
    ]
    with pytest.raises(ValueError, match="'tags' needs the column 'n'"):
        catalog.assemble_flat_input(df, [ListFeature("tags", length_name="n")])


def test_assembles_by_group_with_shared_embedding_table(spark):
    df = spark.sql(
        "SELECT 1 AS row_id, 5L AS origin, 6L AS target, 5L AS shop, 0.5D AS price"
    )
    embeddings_df = spark.sql(
        "VALUES ('city', 5L, array(1F, 2F)), ('city', 6L, array(3F, 4F)) AS t (field, code, vec)"
    )
    city_features = [
        SparseFeature(name, dim=2, table="city", group="route")
        for name in ("origin", "target")
    ]
    features = [SparseFeature("shop", dim=3), DenseFeature("price"), *city_features]

    def assemble(selected_features, **options):
        return (
            embeddings.embed_and_assemble(
                df, "row_id", selected_features, embeddings_df, **options
            )
            .first()
            .asDict(True)
        )

    assert assemble(features) == {
        "row_id": 1,
        "x": [0, 0, 0, 1, 2, 3, 4, 0.5],
        "n_missing": 1,
    }
    assert assemble(features, by_group=True)["groups"] == {
        "default": [[0, 0, 0]],
        "route": [[1, 2], [3, 4]],
    }
    assert (
        assemble(city_features[1:])["x"],
        assemble([DenseFeature("price")])["x"],
    ) == ([3, 4], [0.5])
    with pytest.raises(ValueError, match="sparse or dense"):
        assemble([])


def test_pooling_rejects_unknown_mode_and_invalid_k(spark):
    df = spark.sql("SELECT 1 AS id, array(1L) AS hist_item, 1 AS seq_length")
    item_embeddings = embeddings.build_item_table(
        spark.sql("SELECT 1L AS item_id, array(1F) AS vec")
    )
    with pytest.raises(ValueError, match="pooling mode"):
        embeddings.pool_lists(df, "id", [HISTORY], item_embeddings, modes=["median"])
    for k in (0, 21):
        with pytest.raises(ValueError, match="k must be"):
            embeddings.kmax_pool(df, "id", HISTORY, item_embeddings, k)
