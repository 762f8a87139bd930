from pyspark.sql import functions as F

from flaretag.llm.sieve import apply_bloom_filter
from tests.llm.support import assert_native_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).withColumns(
        {"block": F.lit("extra"), "bits": F.lit("extra")}
    )
    filtered_df = apply_bloom_filter(
        df, spark.range(0, 300_000, 100), "id", broadcast_bytes=0
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 100 == 0), F.count_if(F.col("id") % 100 > 0)
    ).first()
    assert true_positives == 3000 and false_positives < 1000
    assert filtered_df.columns == df.columns
    assert_native_plan(filtered_df)


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(200_000).select(F.nullif("id", F.lit(7)).alias("id"))
    assert apply_bloom_filter(df, df, "id", broadcast_bytes=0).count() == 200_000


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert apply_bloom_filter(
        spark.range(100), spark.range(0), "id", broadcast_bytes=1 << 20
    ).isEmpty()
