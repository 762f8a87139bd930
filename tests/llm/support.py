"""Helpers and small corpora for testing the corpus operators. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import physical_plan, settings, tuples

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row start end window size tokens template item item_id kind mentions secrets candidates owner "
    "repository fingerprint root ids keep quality ticket stripe offset count checksum tree _salt given a.b"
).split()


def generate_text(seed, num_words=120, vocab_size=3000):
    """Generate deterministic text made of synthetic words, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé wo ya zü".split()

    def generate_word():
        word_id = int(vocab_size ** rng.random()) + 14
        return "".join(syllables[word_id // 14**position % 14] for position in range(3))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 2])[0]
        for _ in range(num_words)
    ).strip()


def make_edge_case_rows():
    """Return null, empty, blank, non-ASCII and very long texts; duplicate rows; null, negative and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "\ufeffÉté 😀 \x00 naïve\u00a0中文 " * 9),
        (904, generate_text("long", 40_000)),
        (905, "a" * 70_000),
        (906, generate_text("twice")),
        (906, generate_text("twice")),
        (907, generate_text("one id")),
        (907, generate_text("two texts")),
        (None, generate_text("no id")),
        (None, None),
        (-(2**62), generate_text("negative")),
    ]


def documents(spark, rows, partitions=3, **extra_columns):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMN_NAMES`` and ``extra_columns``."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(["extra"] * len(ids), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def read_stored_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return tuples(pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns)))


def assert_native_plan(rows):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(rows)
    )


def make_skewed_id_df(spark):
    """Build a skewed DataFrame in which half of the rows have a null ID and a third are duplicates of one row."""
    doc_id = "CASE WHEN id % 6 < 2 THEN 1 WHEN id % 6 = 2 THEN id END"
    text = "IF(id % 6 < 2, 'copy', string(id))"
    return spark.range(0, 36_000, 1, 8).selectExpr(
        f"{doc_id} AS doc_id", f"{text} AS text"
    )


def largest_task_share(spark, build_df):
    """Return the fraction of rows in the largest partition. AQE is disabled to prevent coalescing or splitting."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(tuples(build_df().select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def make_embeddings_df(spark, rows, element_type=pa.float32()):
    """Build a ``(vec_id, embedding, label)`` DataFrame, adding columns that conflict with operators' internal names."""
    ids, vectors, labels = zip(*rows) if rows else ((), (), ())
    conflicting_names = "key digest code copies vector row_no is_anchor shard block cluster score rank root a.b".split()
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
        "label": pa.array(labels, pa.int32()),
        **{
            name: pa.array(["extra"] * len(ids), pa.string())
            for name in conflicting_names
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)
