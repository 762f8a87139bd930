"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import Pipeline
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from flaretag.functions.labels import decode_multi_hot
from flaretag.models.chains import named_grid
from flaretag.models.kinds import KINDS, load_classifier
from flaretag.models.tuning import Experiment
from flaretag.operators.splits import FOLDS, SEED, TEST_SHARE
from flaretag.operators.tokens import TextCleaner
from flaretag.plans.chains import search_chain
from flaretag.plans.cleaning import (
    TABLE_NAME,
    CleaningOptions,
    clean_files,
    read_cleaned,
)
from flaretag.plans.files_to_report import files_to_report
from flaretag.plans.ingestion import load_export
from flaretag.plans.lookups import lookup_by_id, write_bucketed_by_id
from flaretag.plans.report import write_overview
from flaretag.plans.scoring import classify_requests, show_labels
from flaretag.plans.training import read_examples, train_classifier
from flaretag.session import build_session
from flaretag.sources.store import ROWS, Store, check_table_name
from flaretag.sources.tables import SCHEMAS
from flaretag.streaming import requests

_MAX_DISPLAY_ROWS = 200
_CATALOG_PLACEHOLDER = "-"


def load(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load a CSV export, which may be one very large file, into a stored table that keeps each record's place."""
    table = load_export(
        spark, given.export, SCHEMAS.get(given.schema, given.schema), given.table
    )
    print(f"records: {table.count()}")


def clean(spark: SparkSession, given: argparse.Namespace) -> None:
    """Clean a message export and a label export (CSV) into a stored table."""
    options = CleaningOptions(
        drop_invalid=not given.keep_invalid,
        drop_duplicates=not given.keep_duplicates,
        table_name=given.table_name,
        genre_columns=not given.no_genre_columns,
        set_aside_bad_records=given.set_aside_bad_records,
        register=given.register,
    )
    result = clean_files(spark, given.messages, given.categories, given.table, options)
    print(
        f"surplus duplicate rows: {result.duplicates_before} before, {result.duplicates_after} after"
    )


def index(spark: SparkSession, given: argparse.Namespace) -> None:
    """Lay out a copy of a stored table, or with "-" of the catalog's table, for lookups and joins by id."""
    write_bucketed_by_id(
        read_cleaned(spark, _resolve_table_path(given.table), given.table_name),
        given.indexed,
    )


def lookup(spark: SparkSession, given: argparse.Namespace) -> None:
    """Print the messages of one id with their labels, reading only their own buckets of an indexed table."""
    found = lookup_by_id(spark, given.indexed, given.id)
    shown = found.rows.withColumn(
        "labels", decode_multi_hot(F.col("label_values"), found.labels)
    )
    shown.drop("label_values").show(_MAX_DISPLAY_ROWS, truncate=80)


def train(spark: SparkSession, given: argparse.Namespace) -> None:
    """Tune, fit, test and save a classifier on a stored table, or with "-" on the catalog's table of that name."""
    cleaner = None
    if given.clean_text or given.stem or given.lexicon or given.stop_words:
        lexicon, stop_words = (
            path and spark.read.parquet(path)
            for path in (given.lexicon, given.stop_words)
        )
        cleaner = TextCleaner.build(
            spark, stem=given.stem, lexicon=lexicon, stop_words=stop_words
        )
    result = train_classifier(
        spark,
        _resolve_table_path(given.table),
        given.model,
        given.kind,
        table_name=given.table_name,
        cleaner=cleaner,
        labels=given.labels,
        settings=_apply_overrides(KINDS[given.kind].default().settings, given.settings),
        search=not given.no_search,
        test_share=given.test_share,
        seed=given.seed,
    )
    print(
        f"test share {result.test_share}, seed {result.seed}, settings {dict(result.choices)}"
    )
    result.scores.orderBy("label").show(_MAX_DISPLAY_ROWS, truncate=False)


def search(spark: SparkSession, given: argparse.Namespace) -> None:
    """Tune a saved, unfitted Pipeline on a stored table, or with "-" on the catalog's, and save the whole search."""
    chain = Pipeline.load(given.chain)
    grid = named_grid(chain, given.grid)
    examples = read_examples(
        spark, _resolve_table_path(given.table), given.table_name, given.labels
    )
    experiment = Experiment.prepare(examples, given.test_share, given.seed, given.folds)
    search_chain(experiment, chain, grid, given.model).orderBy(
        "candidate_no", "part"
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def report(spark: SparkSession, given: argparse.Namespace) -> None:
    """Store the overview of a table, or with "-" of the catalog's table, and of the scores saved beside a model."""
    overview = write_overview(
        spark,
        _resolve_table_path(given.table),
        given.model,
        given.output,
        table_name=given.table_name,
    )
    overview.orderBy("series", "name").show(_MAX_DISPLAY_ROWS, truncate=False)


def classify(spark: SparkSession, given: argparse.Namespace) -> None:
    """Classify a Parquet table of requests with a saved model."""
    classify_requests(
        given.model,
        spark.read.schema(SCHEMAS["requests"]).parquet(given.requests),
        given.output,
    )


def ask(spark: SparkSession, given: argparse.Namespace) -> None:
    """Print the labels that a saved model gives one text."""
    rows = show_labels(
        load_classifier(spark, given.model), spark.range(1), F.lit(given.text), "id"
    )
    for row in rows.collect():
        print(f"[{'x' if row['predicted'] else ' '}] {row['display_name']}")


def stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Classify the requests that have arrived in a Parquet folder since the last run."""
    arriving = spark.readStream.schema(SCHEMAS["requests"]).parquet(given.requests)
    requests.classify(
        arriving, given.model, given.output, given.every
    ).awaitTermination()


def deliveries(spark: SparkSession, given: argparse.Namespace) -> None:
    """Clean, train and report on a Parquet table of delivered files, resuming a stopped run."""
    delivered = spark.read.schema(SCHEMAS["delivered_files"]).parquet(given.deliveries)
    files_to_report(delivered, given.output, given.kind).orderBy("series", "name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def show(spark: SparkSession, given: argparse.Namespace) -> None:
    """Print the first rows of a stored table."""
    Store(spark, given.location).read(given.table_name).show(given.rows, truncate=80)


def _resolve_table_path(table: str) -> str | None:
    return None if table == _CATALOG_PLACEHOLDER else table


def _apply_overrides(usual: Any, given: Any) -> Any:
    """Settings, which may be nested, with the values of a JSON object in place of their own."""
    if isinstance(given, dict):
        return replace(
            usual,
            **{
                name: _apply_overrides(getattr(usual, name), value)
                for name, value in given.items()
            },
        )
    return tuple(given) if isinstance(given, list) else given


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flaretag", description="Clean and classify multi-label messages."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        for path in paths:
            own.add_argument(path)
        return own

    loading = command(load, "export", "table")
    loading.add_argument(
        "--schema",
        help="'messages', 'categories' or columns such as 'id bigint, text string'",
    )
    cleaning = command(clean, "messages", "categories", "table")
    cleaning.add_argument(
        "--keep-invalid", action="store_true", help="keep messages without valid labels"
    )
    cleaning.add_argument(
        "--keep-duplicates", action="store_true", help="keep all copies of a row"
    )
    cleaning.add_argument(
        "--no-genre-columns", action="store_true", help="add no 0/1 column per genre"
    )
    cleaning.add_argument(
        "--set-aside-bad-records",
        action="store_true",
        help="store them and do not fail",
    )
    cleaning.add_argument(
        "--register",
        action="store_true",
        help="enter the table in the catalog by its name",
    )
    indexing = command(index, "table", "indexed")
    command(lookup, "indexed").add_argument("id", type=int)
    training = command(train, "table", "model")
    training.add_argument(
        "--settings", type=json.loads, default={}, help='as JSON, such as {"trees": 20}'
    )
    training.add_argument(
        "--clean-text",
        action="store_true",
        help="replace web addresses and drop stop words",
    )
    training.add_argument(
        "--stem", action="store_true", help="clean the text and stem it"
    )
    training.add_argument(
        "--lexicon", help="clean the text and lemmatize it with this Parquet table"
    )
    training.add_argument(
        "--stop-words",
        help="clean the text with this Parquet table, not the English list",
    )
    training.add_argument(
        "--no-search", action="store_true", help="use the default settings"
    )
    searching = command(search, "table", "chain", "model")
    searching.add_argument(
        "--grid",
        type=json.loads,
        default={},
        help='such as {"TextCleaning.stem": [false, true]}',
    )
    searching.add_argument("--folds", type=int, default=FOLDS)
    for own in (training, searching):
        own.add_argument(
            "--labels", nargs="+", help="learn only these labels, in this order"
        )
        own.add_argument("--test-share", type=float, default=TEST_SHARE)
        own.add_argument("--seed", type=int, default=SEED)
    reporting = command(report, "table", "model", "output")
    command(classify, "model", "requests", "output")
    command(ask, "model", "text")
    streaming = command(stream, "model", "requests", "output")
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    all_stages = command(deliveries, "deliveries", "output")
    showing = command(show, "location")
    showing.add_argument("--table-name", type=check_table_name, default=ROWS)
    showing.add_argument("--rows", type=int, default=20)
    for own in (cleaning, indexing, training, searching, reporting):
        own.add_argument("--table-name", type=check_table_name, default=TABLE_NAME)
    for own in (training, all_stages):
        own.add_argument("--kind", choices=sorted(KINDS), default="forest")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flaretag").setLevel(logging.INFO)
    given.job(build_session(), given)
