import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flaretag.session import CHECKPOINT_DIR_KEY, new_folder
from flaretag.sources.store import ROWS, IncrementalTable, Store, overwrite_table
from tests.support import assert_same_rows


def make_failing_df(spark):
    return spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )


def test_store_is_unreadable_before_first_successful_write(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        store.replace({ROWS: make_failing_df(spark)})
    assert not store.exists()
    with pytest.raises(FileNotFoundError):
        store.read()


def test_failed_append_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace({"a": spark.range(1), "b": spark.range(2)}, {"note": "first"})

    with pytest.raises(PySparkException):
        store.append("monday", {"a": spark.range(5), "b": make_failing_df(spark)})

    assert (
        store.read("a").count(),
        store.read("b").count(),
        store.has_load("monday"),
    ) == (1, 2, False)
    store.append("monday", {"a": spark.range(5), "b": spark.range(5)})
    assert (store.read("a").count(), store.read("b").count(), store.properties()) == (
        6,
        7,
        {"note": "first"},
    )
    assert len(store.superseded()) == 1


def test_overwrite_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    old_df = overwrite_table(spark.range(2), str(tmp_path))
    new_df = overwrite_table(old_df.selectExpr("string(id) AS text"), str(tmp_path))
    assert_same_rows(old_df, [(0,), (1,)])
    assert_same_rows(new_df, [("0",), ("1",)])
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_store_rejects_schema_mismatch_and_unknown_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append("one", {ROWS: spark.range(1)})
    with pytest.raises(ValueError, match="but was given"):
        store.append("two", {ROWS: spark.range(1).selectExpr("string(id) AS id")})
    with pytest.raises(ValueError, match="not 'other'"):
        store.read("other")


def test_incremental_loads_are_idempotent_across_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=2)
    table = IncrementalTable(
        store, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for load_id in [1, 2, 2, 3, 4, 1]:
        table.apply(str(load_id), spark.range(load_id).withColumn("n", F.lit(1)))
    assert_same_rows(table.read(), [(0, 4), (1, 3), (2, 2), (3, 1)])
    assert len(store.folders()) == 2


def test_compaction_limits_part_count_without_rewriting_large_part(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=3)
    store.append(0, {ROWS: spark.range(-50_000, 1)})
    (large_part_dir,) = store.folders()
    for load_id in [1, 2, 3, 4, 5, 6, 3]:
        store.append(load_id, {ROWS: spark.range(load_id, load_id + 1)})
        store.merge_recent_parts()
        assert len(store.folders()) <= 3 and store.folders()[0] == large_part_dir
    assert_same_rows(
        store.read().where("id >= 0"), [(load_id,) for load_id in range(7)]
    )


def test_working_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_folder(spark, "x")
    second_dir = new_folder(spark, "x")
    assert first_dir != second_dir
    assert second_dir.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
