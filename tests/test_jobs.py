"""End-to-end job tests, from input files to reports, run through the CLI."""

import pytest

from flaretag.cli import main
from flaretag.plans.training import SCORES_DIR
from flaretag.queries.streams_sql import OVERVIEW_COUNTS
from flaretag.sources.csv_files import write_csv
from flaretag.sources.store import Store
from flaretag.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


def raise_interrupted(*_):
    raise InterruptedError


def test_cli_runs_end_to_end_from_csv_exports_to_predictions(
    spark, small_dir, tmp_path, capsys
):
    paths = {
        name: str(tmp_path / name)
        for name in "messages categories table model report batch stream".split()
    }
    for name in ("messages", "categories"):
        write_csv(read_table(spark, small_dir, name), paths[name])
    requests_path = f"{small_dir}/requests.parquet"

    main(
        [
            "clean",
            paths["messages"],
            paths["categories"],
            paths["table"],
            "--table-name",
            "own",
        ]
    )
    main(
        [
            "train",
            paths["table"],
            paths["model"],
            "--table-name=own",
            "--no-search",
            "--seed=7",
            "--test-share=0.5",
        ]
    )
    main(
        [
            "report",
            paths["table"],
            paths["model"],
            paths["report"],
            "--table-name",
            "own",
        ]
    )
    main(["classify", paths["model"], requests_path, paths["batch"]])
    main(["stream", paths["model"], requests_path + "*", paths["stream"]])
    main(["ask", paths["model"], "We need water"])
    main(["show", paths["batch"]])

    stdout = capsys.readouterr().out
    assert (
        "0 after" in stdout
        and "test share 0.5, seed 7" in stdout
        and "Asks For Help" in stdout
    )
    assert "[x] On Topic" in stdout and "[ ] Volcanic Ash" in stdout
    report_df = Store(spark, paths["report"]).read()
    scores_df = Store(spark, paths["model"]).read(SCORES_DIR)
    assert_same_rows(
        report_df.where("series = 'f1'").drop("series"), scores_df.select("label", "f1")
    )
    assert_same_rows(
        report_df.where("series <> 'f1'"), run_sql(small_dir, OVERVIEW_COUNTS)
    )
    assert_same_rows(
        Store(spark, paths["stream"])
        .read()
        .selectExpr("request_id", "explode(flagged)"),
        Store(spark, paths["batch"])
        .read()
        .where("predicted = 1")
        .select("request_id", "label"),
    )
