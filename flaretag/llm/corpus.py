"""Helpers for reading a corpus and joining per-document findings back to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.functions.columns import get_hashable_columns, named
from flaretag.llm.sieve import apply_bloom_filter
from flaretag.operators.lookup import fits_broadcast_limit
from flaretag.operators.partitioning import expand_duplicates, repartition_small_input
from flaretag.session import BROADCAST_BYTES_KEY, get_byte_limit, new_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_TABLE_BYTES_PER_ROW = 80


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``. Small inputs are repartitioned across all cores."""
    return repartition_small_input(
        docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
        )
    )


def document_key() -> Column:
    """Return the ``doc`` join key, which is never null and distinguishes different texts with the same id."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return F.struct(*fields).alias("doc")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``exclusions.doc``, keeping all columns."""
    flagged = join_findings(
        docs, exclusions.select("doc", F.lit(True).alias("is_unwanted")).distinct()
    )
    return flagged.where(F.col("is_unwanted").isNull()).select("row.*")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs``, packed into a ``row`` struct, to ``findings``, which has at most one row per ``doc``.

    The findings are materialized and sized first. If small, they are broadcast to avoid shuffling text. Otherwise
    only rows that pass their Bloom filter are shuffled, with duplicate rows collapsed for the shuffle.
    """
    keyed_docs = docs.select(document_key(), to_row_struct(docs))
    findings = write_staging_table(findings, "findings")
    if fits_broadcast_limit(findings, _HASH_TABLE_BYTES_PER_ROW):
        return keyed_docs.join(F.broadcast(findings), "doc", "left")
    candidates, unmatched = _split_by_bloom_filter(keyed_docs, findings, "doc")
    joined = expand_duplicates(
        _count_rows(candidates, "doc").join(findings.hint("merge"), "doc", "left")
    )
    return joined.drop("copy_no").unionByName(unmatched, allowMissingColumns=True)


def count_duplicate_rows(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``(row, copies)`` per distinct row and whether duplicates exist. Most unique rows skip the shuffle."""
    packed = df.select(to_row_struct(df))
    hashed = packed.withColumn("row_hash", row_hash(packed))
    duplicate_hashes = write_staging_table(
        hashed.groupBy("row_hash").count().where("count > 1"), "repeated"
    )
    if duplicate_hashes.isEmpty():
        return packed.withColumn("copies", F.lit(1)), False
    candidates, unique = _split_by_bloom_filter(hashed, duplicate_hashes, "row_hash")
    return (
        _count_rows(candidates, "row_hash")
        .unionByName(unique.withColumn("copies", F.lit(1)))
        .drop("row_hash"),
        True,
    )


def row_hash(df: DataFrame) -> Column:
    """Hash the ``row`` struct together with a null flag for each of its fields."""
    null_flags = (
        F.col("row")[name].isNull() for name in df.schema["row"].dataType.names
    )
    return F.xxhash64(_comparable_row(df), *null_flags)


def _comparable_row(df: DataFrame) -> Column:
    """Return ``row``, serialized to JSON if it contains maps or variants, which Spark cannot hash or compare."""
    return F.col("row") if get_hashable_columns(df.select("row")) else F.to_json("row")


def _count_rows(df: DataFrame, key: str) -> DataFrame:
    grouped = df.groupBy(key, _comparable_row(df).alias("content"))
    return grouped.agg(F.first("row").alias("row"), F.count("*").alias("copies")).drop(
        "content"
    )


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not."""
    limit = get_byte_limit(df.sparkSession, BROADCAST_BYTES_KEY)
    return apply_bloom_filter(df, keys_df, key, limit), apply_bloom_filter(
        df, keys_df, key, limit, passing=False
    )


def to_row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid column name collisions."""
    return F.struct(*map(named, docs.columns)).alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per ``key``.

    Rows are salted by content hash. Each lookup row is replicated only to the salts that occur with its key,
    so a rare key costs one copy and a hot key is spread across all tasks. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df)))
    )
    replicated = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def write_staging_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared directory, then clean up its shuffle files.

    Unlike a checkpoint, the table has real size statistics. Iterative jobs need these: the estimates that
    checkpoints inherit multiply with every join until query planning stalls.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
