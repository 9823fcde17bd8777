import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from partwise.llm.hot_keys import join_with_key_counts
from partwise.runtime.session import session_settings
from tests.llm.corpus import WITHOUT_SKEW_HANDLING, create_df, collect_sorted_tuples


@pytest.mark.parametrize(
    "keys",
    [[], [None] * 3, [7] * 3, [0] * 900 + [None] * 50 + [*range(600)] * 2 + [-1]],
)
def test_result_matches_plain_join(spark, keys):
    df = create_df(spark, enumerate(keys), "id long, key long")
    counts_df = df.groupBy("key").count().where("count > 1")
    assert collect_sorted_tuples(
        join_with_key_counts(df, counts_df, ["key"])
    ) == collect_sorted_tuples(df.join(counts_df, "key"))


def test_hot_key_does_not_skew_partitions(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(0, 60_000, 1, 8).withColumn("key", skewed_key)
    with session_settings(spark, WITHOUT_SKEW_HANDLING):
        joined_df = join_with_key_counts(df, df.groupBy("key").count(), ["key"])
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 60_000 and max(sizes) < 7000
