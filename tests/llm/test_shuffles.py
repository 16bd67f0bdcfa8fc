from pyspark.sql import functions as F

from clicktable.llm.components import connected_components
from clicktable.llm.corpus import deduplicate_by_id
from clicktable.llm.shuffles import join_groups, checkpoint_and_release_shuffles
from clicktable.session import create_small_df
from tests.llm.corpora import collect_by_id, documents


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": 32})
    df = spark.range(6000).selectExpr("id", "IF(id % 2 = 0, NULL, id % 500) AS host")
    joined_df = join_groups(
        df,
        checkpoint_and_release_shuffles(df.groupBy("host").count()),
        "host",
        "count",
        ["id"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1000


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (2, None), (2, None), (None, "c")]
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            deduplicate_by_id(documents(spark, rows))
        ).items()
    } == {1: "b", 2: None}


def test_connected_components_on_path_and_star_graphs(spark):
    path_edges = [(7 * i % 41, 7 * (i + 1) % 41) for i in range(40)]
    star_edges = [(200, leaf) for leaf in range(100, 120)]
    components_df = connected_components(
        create_small_df(
            spark, [*path_edges, *star_edges, *star_edges, (300, 300)], "a long, b long"
        )
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 41), 0
    ) | dict.fromkeys([*range(101, 120), 200], 100)
