"""Tests for the corpus pipeline. The benchmark question and the credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flaretag.llm.byte_pairs import BpeVocabulary
from flaretag.llm.corpus import read_table
from tests.llm.support import documents, generate_text

QUESTION = "how many of the red marbles are left in the bag after the blue ones have been taken out"


def clean_text(seed):
    return generate_text(seed, 600, 200)


CLEAN_ROWS = [(i, clean_text(i)) for i in range(40)] + [
    (None, clean_text("no id")),
    (40, generate_text("long", 30_000, 200)),
]
TEXT_WITH_SECRET = f"{clean_text('leak')} password=h4Gk9sQw1Zp"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    # Deliberately corrupted text.
    low_quality = [
        (100 + i, generate_text(i, 3000, 200).upper().replace(" ", "!! "))
        for i in range(20)
    ] + [(200, None), (201, "")]
    duplicates = [
        (300, clean_text(1)),
        (301, clean_text(2).replace(" ", "  ")),
        CLEAN_ROWS[3],
    ]
    rows = [
        *CLEAN_ROWS,
        *low_quality,
        *duplicates,
        (400, f"{clean_text('quote')} {QUESTION}"),
        (500, TEXT_WITH_SECRET),
    ]
    extra_columns = {
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([None if i % 2 else "site" for i in range(len(rows))]),
        "n_chars": pa.array([None if text is None else len(text) for _, text in rows]),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows, **extra_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = {"doc_id": [*range(30), *range(100, 120)], "quality": [1] * 30 + [0] * 20}
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir).toArrow()
    decoded = (
        BpeVocabulary.load().decode(result["ids"].combine_chunks()).cast(pa.string())
    )
    rows = list(zip(result["doc_id"].to_pylist(), decoded.to_pylist()))
    assert len(rows) == len(CLEAN_ROWS) + 1
    assert set(rows) == {
        *CLEAN_ROWS,
        (500, TEXT_WITH_SECRET.replace("h4Gk9sQw1Zp", "[SECRET]")),
    }


def test_redaction_recomputes_n_chars(spark, corpus_dir):
    redacted_df = corpus_pipeline.redact(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert redacted_df.where("NOT n_chars <=> length(text)").isEmpty()


def test_empty_input_preserves_schema_until_last_stage(spark, corpus_dir):
    empty_df = read_table(spark, corpus_dir, "documents").limit(0)
    results = [
        stage(spark, empty_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result_df.isEmpty() for result_df in results)
    assert all(result_df.dtypes == empty_df.dtypes for result_df in results[:-1])
