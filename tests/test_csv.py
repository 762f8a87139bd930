"""CSV read and write tests on randomly generated files. All data, including malformed records, is synthetic."""

import random

import pytest
from flaretag.sources.csv_files import read_csv, write_csv
from flaretag.sources.tables import SCHEMAS
from tests.awkward import START
from tests.support import assert_same_rows

TEXT_FRAGMENTS = ["NA", "null", '""', "\r\n", *"a \t,\"\\\n#'é🚨\ufeff\u2028\0"]
HEADER = "id,message,original,genre"


def random_text(rng, fragments=TEXT_FRAGMENTS):
    return "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 3, 8])))


def format_csv_record(rng, fields):
    def format_field(field):
        must_quote = any(char in field for char in '",\r\n') or fields == [""]
        return (
            '"' + field.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else field
        )

    return ",".join(map(format_field, fields))


def random_deliveries(seed, num_files):
    rng = random.Random(seed)
    rows = []
    valid_rows = []
    rejected_rows = []
    for file_id in range(num_files):
        lines = [HEADER]
        for _ in range(rng.randrange(12)):
            id_text = rng.choice(
                ["7", "007", "9" * 18] * 3 + ["", "x", "-1", "1 ", "1\n", "9" * 19]
            )
            fields = [
                id_text,
                *(random_text(rng) for _ in range(rng.choice([3] * 8 + [0, 2, 4]))),
            ]
            lines.append(format_csv_record(rng, fields))
            if len(fields) != 4:
                rejected_rows.append((file_id, "wrong_width"))
            elif not id_text.isdigit() or len(id_text) > 18:
                rejected_rows.append((file_id, "bad_id"))
            else:
                valid_rows.append(
                    (file_id, int(id_text), *(field or None for field in fields[1:]))
                )
        prefix = rng.choice(["", "\ufeff", "\r\n", "\ufeff\n"])
        line_endings = [
            *rng.choices(["\n", "\r\n", "\n\r\n"], k=len(lines) - 1),
            rng.choice(["", "\n"]),
        ]
        rows.append(
            (
                file_id,
                "messages",
                START,
                prefix + "".join(map(str.__add__, lines, line_endings)),
            )
        )
    return rows, valid_rows, rejected_rows


def deliveries(spark, *file_contents):
    rows = [
        (file_id, "messages", START, content)
        for file_id, content in enumerate(file_contents)
    ]
    return spark.createDataFrame(rows, SCHEMAS["delivered_files"]).coalesce(1)


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, -1, 2**62]),
            *(random_text(rng, [*TEXT_FRAGMENTS, "\r"]) or None for _ in range(3)),
        )
        for _ in range(5000)
    ]
    write_csv(
        spark.createDataFrame(rows, SCHEMAS["messages"]), str(tmp_path / "export")
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "export"), SCHEMAS["messages"]), rows
    )


def test_preserves_multiline_fields_with_lf_and_crlf_line_endings(spark, tmp_path):
    rng, expected = random.Random(4), []
    for name, line_ending in {"windows": "\r\n", "unix": "\n"}.items():
        records = [
            [str(id), *(random_text(rng, [*TEXT_FRAGMENTS, "\r"]) for _ in range(3))]
            for id in range(2000)
        ]
        lines = [HEADER, *(format_csv_record(rng, fields) for fields in records), ""]
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(lines).encode())
        expected += [
            (int(id), *(field or None for field in fields)) for id, *fields in records
        ]
    assert_same_rows(read_csv(spark, str(tmp_path), SCHEMAS["messages"]), expected)
