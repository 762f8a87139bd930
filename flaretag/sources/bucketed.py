"""Hash-bucketed tables that support joins and lookups by key without shuffling the stored data."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flaretag.functions.columns import array_literal, get_hashable_columns, named
from flaretag.operators.lookup import fits_broadcast_limit
from flaretag.operators.partitioning import find_hot_keys, is_small_input
from flaretag.session import checkpoint
from flaretag.sources.store import Store

ROWS_PER_BUCKET = 1_000_000

# Spark's per-table bucket limit.
MAX_BUCKETS = 100_000

_MIN_BUCKETS = 8
_MAX_SPLIT_KEYS = 1000
_POSITION_COLUMN = "_place"


def write_buckets(df: DataFrame, key: str, num_buckets: int, path: str) -> None:
    """Write Parquet to a new directory, bucketed and sorted by ``key``, with one file per bucket."""
    writer = (
        df.repartition(num_buckets, key)
        .write.format("parquet")
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, path=Store(df.sparkSession, path).qualified(path)
        )


def read_buckets(
    spark: SparkSession, schema: StructType, key: str, num_buckets: int, path: str
) -> DataFrame:
    """Read data written by ``write_buckets`` in any session, exposing its bucket layout to the planner."""
    location = (
        Store(spark, path).qualified(path).replace("\\", "\\\\").replace("'", "\\'")
    )
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table is external, so dropping it keeps its files.
    """
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedTable:
    """A stored table for repeated lookups and joins on an integer key. Requires no server or persistent catalog.

    Rows are bucketed by key. Hot keys are salted to spread their rows across several buckets, and lookups and
    joins on those keys cover every salt value.
    """

    def __init__(self, spark: SparkSession, location: str):
        store = Store(spark, location)
        metadata = store.properties()
        self.key = metadata["key"]
        self.buckets = metadata["buckets"]
        self.properties = metadata["properties"]
        self._parts = dict(metadata["parts"])
        schema = StructType.fromJson(metadata["schema"])
        self._placed = read_buckets(
            spark,
            schema,
            _POSITION_COLUMN,
            self.buckets,
            f"{store.folders()[0]}/buckets",
        )

    @classmethod
    def write(
        cls,
        df: DataFrame,
        key: str,
        location: str,
        properties: Mapping | None = None,
        buckets: int | None = None,
    ) -> BucketedTable:
        """Overwrite ``location`` with ``df``. The default bucket count targets ``ROWS_PER_BUCKET`` rows each."""
        df, spark = checkpoint(df), df.sparkSession
        row_count = df.count()
        buckets = buckets or min(
            max(math.ceil(row_count / ROWS_PER_BUCKET), _MIN_BUCKETS), MAX_BUCKETS
        )
        rows_per_salt = math.ceil(row_count / buckets / 4)
        key_counts = df.select(named(key).alias("key")).dropna().groupBy("key").count()
        hot_keys = (
            key_counts.where(F.col("count") > rows_per_salt)
            .orderBy(F.desc("count"))
            .take(_MAX_SPLIT_KEYS)
        )
        salt_counts = {
            value: math.ceil(count / rows_per_salt) for value, count in hot_keys
        }
        salt = F.pmod(
            F.xxhash64(*get_hashable_columns(df)), _salt_count(key, salt_counts)
        )
        salted_df = df.withColumn(_POSITION_COLUMN, _join_key(df, key, salt, "stored"))
        layout = {
            "key": key,
            "buckets": buckets,
            "parts": list(salt_counts.items()),
            "schema": salted_df.schema.jsonValue(),
        }
        Store(spark, location).replace(
            {},
            {**layout, "properties": dict(properties or {})},
            lambda path: write_buckets(
                salted_df, _POSITION_COLUMN, buckets, f"{path}/buckets"
            ),
        )
        return cls(spark, location)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._placed.drop(_POSITION_COLUMN)

    def fetch(self, *keys: int | None) -> DataFrame:
        """Return the rows matching any of ``keys``, scanning only their buckets. Null keys never match."""
        salted_keys = [
            f"{key}/{salt}"
            for key in keys
            if key is not None
            for salt in range(self._parts.get(key, 1))
        ]
        return self._placed.where(F.col(_POSITION_COLUMN).isin(salted_keys)).drop(
            _POSITION_COLUMN
        )

    def join(self, left_df: DataFrame, keep_unmatched: bool = True) -> DataFrame:
        """Join ``left_df`` to this table on its key: a left join if ``keep_unmatched``, otherwise an inner join.

        Only ``left_df`` is shuffled, to match the stored buckets. Its hot keys skip the shuffle too if their
        matching stored rows are small enough to broadcast. Null keys never match.
        """
        how = "left" if keep_unmatched else "inner"
        key = named(self.key)
        hot_keys = (
            set()
            if is_small_input(left_df)
            else find_hot_keys(left_df, self.key, self.buckets)
        )
        if None not in hot_keys:
            return self._join(left_df, hot_keys, how)
        null_key_df = left_df.where(key.isNull() & F.lit(keep_unmatched))
        joined_df = self._join(left_df.where(key.isNotNull()), hot_keys - {None}, how)
        return joined_df.unionByName(null_key_df, allowMissingColumns=True)

    def _join(self, left_df: DataFrame, hot_keys: set[int], how: str) -> DataFrame:
        key = named(self.key)
        if not hot_keys or not fits_broadcast_limit(hot_df := self.fetch(*hot_keys)):
            return self._join_in_place(left_df, how)
        non_hot_df = self._join_in_place(
            left_df.where(key.isNull() | ~key.isin(hot_keys)), how
        )
        return non_hot_df.unionByName(
            left_df.where(key.isin(hot_keys)).join(F.broadcast(hot_df), self.key, how)
        )

    def _join_in_place(self, left_df: DataFrame, how: str) -> DataFrame:
        num_salts = _salt_count(self.key, self._parts)
        salted_df = left_df.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted_df = salted_df.withColumn(
            _POSITION_COLUMN, _join_key(left_df, self.key, F.col("_part"), "asking")
        )
        stored_df = self._placed.drop(self.key).withColumn("_matched", F.lit(True))
        # A key with multiple salts always has a match, but some salts may be empty, so drop their unmatched rows.
        joined_df = salted_df.join(
            stored_df.hint("merge"), _POSITION_COLUMN, how
        ).where(F.col("_matched") | (num_salts == 1))
        return joined_df.drop(_POSITION_COLUMN, "_part", "_matched")


def _salt_count(key: str, salt_counts: Mapping[int, int]) -> Column:
    salt_count_map = F.map_from_arrays(
        array_literal(salt_counts, "bigint"), array_literal(salt_counts.values(), "int")
    )
    return F.coalesce(
        F.try_element_at(salt_count_map, named(key).cast("bigint")), F.lit(1)
    )


def _join_key(df: DataFrame, key: str, salt: Column, side: str) -> Column:
    """Build the salted key used for bucketing and joins.

    Null keys are spread across buckets by row hash and prefixed with ``side`` so that they never match.
    """
    null_key_fallback = F.concat(
        F.lit(f"{side}/"), F.xxhash64(*get_hashable_columns(df))
    )
    return F.coalesce(
        F.concat(named(key).cast("bigint"), F.lit("/"), salt), null_key_fallback
    )
