"""Compare CSV reads split across tasks with Python's csv module. All data, including malformed rows, is synthetic."""

import csv
import gzip
import io
import random

import pytest

from flaretag.cli import main
from flaretag.sources.csv_files import read_csv, read_csv_leniently
from flaretag.sources.store import Store
from flaretag.sources.tables import SCHEMAS
from tests.support import assert_same_rows, settings, tuples

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 40,
}


def parse_with_python_csv(text):
    return [
        [field or None for field in fields]
        for fields in csv.reader(io.StringIO(text, newline=""))
        if fields
    ][1:]


def test_matches_python_csv_on_unescaped_quotes_and_bare_carriage_returns(
    spark, tmp_path, as_if_large
):
    rng, expected = random.Random(1), []
    for name in ("one.csv", "two.csv", "three.csv.gz"):
        text = (
            "a,b\n"
            + "".join(
                rng.choices(['"', '""', ",", "x", " ", "\n", "\r\n", "\r"], k=6000)
            )
            + 'x"\nlast,one'
        )
        (tmp_path / name).write_bytes(
            (gzip.compress if name.endswith(".gz") else bytes)(text.encode())
        )
        expected += parse_with_python_csv(text)
    with settings(spark, SMALL_SPLITS_CONF):
        valid_df, malformed_df = read_csv_leniently(
            spark, str(tmp_path), "a string, b string"
        )
    assert_same_rows(
        valid_df, [tuple(fields) for fields in expected if len(fields) == 2]
    )
    assert malformed_df.count() == sum(len(fields) != 2 for fields in expected)


@pytest.mark.parametrize("record", ["x,b", "2", "2,b,c", '2,"never closed\n3,c\n'])
def test_malformed_record_is_reported_with_file_and_record_number(
    spark, tmp_path, record
):
    (tmp_path / "export.csv").write_text(f"id,categories\n1,a\n{record}")
    with pytest.raises(Exception, match="record 2 of .*export.csv does not fit"):
        read_csv(spark, str(tmp_path), SCHEMAS["categories"]).select(
            "categories"
        ).collect()
    valid_df, malformed_df = read_csv_leniently(
        spark, str(tmp_path), SCHEMAS["categories"]
    )
    assert (tuples(valid_df), tuples(malformed_df.drop("file"))) == (
        [(1, "a")],
        [(2, record)],
    )


def test_load_command_infers_schema_and_skips_empty_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = "n,big,x,ok,word"
    for file_idx, text in enumerate(
        ["", f"{header}\r\n", f"{header}\n1,3000000000,1.5,true,NA\r\n,1,2,,7\n"]
    ):
        (tmp_path / "in" / f"{file_idx}.csv").write_bytes(text.encode())
    main(["load", str(tmp_path / "in"), str(tmp_path / "table")])
    df = Store(spark, str(tmp_path / "table")).read().drop("source_file")
    assert (
        df.schema.simpleString()
        == "struct<record_no:bigint,n:int,big:bigint,x:double,ok:boolean,word:string>"
    )
    assert_same_rows(
        df, [(1, 1, 3_000_000_000, 1.5, True, "NA"), (2, None, 1, 2.0, None, "7")]
    )
