"""Command-line interface: ``python -m quillcast <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quillcast import plans, streaming
from quillcast.functions.text import TextLimits
from quillcast.network.shape import NetworkShape
from quillcast.operators.columns import MissingColumnsError
from quillcast.operators.embeddings import WordVectors
from quillcast.operators.spelling import check_spelling, with_corrections
from quillcast.operators.training import RunFolders, TrainingPlan
from quillcast.operators.weekly import PREDICTORS
from quillcast.plans import batches, count_models, predictions, training
from quillcast.schemas import TEST_QUESTIONS, WEEK_KEY
from quillcast.session import build_session
from quillcast.settings import ModelSettings
from quillcast.sources import word_vectors
from quillcast.sources.checkpoints import (
    NoCheckpointError,
    SettingsChangedError,
    read_latest,
)
from quillcast.sources.csv_files import INPUT_ORDER, read_csv, write_csv
from quillcast.sources.csv_records import MixedHeadersError
from quillcast.sources.deliveries import load_csv_folder
from quillcast.sources.tables import write_table


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Import all ``plans`` and ``streaming`` modules and return the registered queries, sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(plans.QUERIES.items()))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    query = discover_queries()[args.name]
    if args.output and "output" in inspect.signature(query).parameters:
        query(spark, args.data, output=args.output).show()
    elif args.output:
        query(spark, args.data).write.parquet(args.output)
    else:
        query(spark, args.data).show()


def _fit_city(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit one city's Poisson model from CSV files, and show its coefficients and mean absolute error."""
    paths = args.labels, args.features, args.test_features
    fit = count_models.fit_city_from_csv(spark, *paths, args.city, args.predictors)
    fit.model.terms().show(len(args.predictors) + 1, truncate=False)
    fit.summary.show()
    if args.forecast:
        write_csv(fit.test_rows.select(*WEEK_KEY, "expected_cases"), args.forecast)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write weekly case forecasts for a weather file using saved per-city coefficients."""
    write_csv(
        count_models.forecast_from_csv(spark, args.coefficients, args.features),
        args.output,
    )


def _build_embeddings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse a word-vector text file into the embedding table used for training and scoring."""
    embeddings = word_vectors.write_embedding_table(
        word_vectors.read_vector_file(spark, args.vectors), args.output
    )
    embeddings.groupBy("kind").count().show()


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a stratified 99:1 split of a question file and write the holdout set."""
    split = batches.split_question_file(
        spark, args.questions, args.holdout, args.unlabelled
    )
    split.groupBy("split_name", "target").count().orderBy("split_name", "target").show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the question network (only its dense layers with --encoder), then evaluate it on the holdout set."""
    folders = RunFolders(args.checkpoints, args.history, args.holdout, args.scores)
    vectors = _load_word_vectors(spark, args)
    overrides = _get_provided_options(args, TrainingPlan)
    if args.encoder:
        plan = replace(training.CLASSIFIER_PLAN, **overrides)
        training.train_classifier(
            args.questions, vectors, read_latest(spark, args.encoder), folders, plan
        )
    else:
        questions = batches.read_question_file(spark, args.questions)
        shape = NetworkShape(**_get_provided_options(args, NetworkShape))
        limits = TextLimits(**_get_provided_options(args, TextLimits))
        settings = ModelSettings(shape, limits, args.logit_threshold)
        training.train_network(
            questions,
            vectors,
            None,
            folders,
            replace(training.NETWORK_PLAN, **overrides),
            settings,
        )
    _show_class_counts(training.report_on_holdout(spark, vectors, folders, args.report))


def _get_provided_options(args: argparse.Namespace, config_class: type) -> dict:
    """Return the provided CLI options that match a dataclass's fields, converting lists to tuples."""
    values = {
        field.name: getattr(args, field.name)
        for field in fields(config_class)
        if field.name in args
    }
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory of question, weather and case-count CSVs into typed tables, tracking each record's status."""
    load_csv_folder(spark, args.folder, args.output).groupBy(
        "kind", "status"
    ).count().orderBy("kind", "status").show()


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify an unlabelled question file with the latest checkpoint."""
    inputs = (
        args.questions,
        _load_word_vectors(spark, args),
        read_latest(spark, args.checkpoints),
    )
    _show_class_counts(predictions.predict_file(*inputs, args.output))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a labelled question file with the latest checkpoint and write each row with its prediction."""
    inputs = (
        args.questions,
        _load_word_vectors(spark, args),
        read_latest(spark, args.checkpoints),
    )
    _show_class_counts(predictions.report_on_file(*inputs, args.output))


def _score_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a directory of incoming question files, and write a report and the predictions in input order."""
    inputs = (
        args.folder,
        _load_word_vectors(spark, args),
        read_latest(spark, args.checkpoints),
    )
    _show_class_counts(predictions.score_folder(*inputs, args.output))


def _head(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first valid records of a CSV file or directory, in input order."""
    df = read_csv(spark, args.file, keep_order=True)
    df.orderBy(INPUT_ORDER).drop(INPUT_ORDER).show(args.rows)


def _spell(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write in-vocabulary corrections for misspelt words in the question files, and show the most frequent."""
    questions = reduce(
        DataFrame.union,
        [read_csv(spark, path, TEST_QUESTIONS) for path in args.questions],
    )
    spelling = check_spelling(
        questions, word_vectors.read_embedding_table(spark, args.embeddings)
    )
    write_table(spelling.corrections, args.output).orderBy(
        ["n_uses", "word"], ascending=[False, True]
    ).show()


def _load_word_vectors(spark: SparkSession, args: argparse.Namespace) -> WordVectors:
    vocabulary = word_vectors.read_embedding_table(spark, args.embeddings)
    if args.corrections:
        vocabulary = with_corrections(vocabulary, spark.read.parquet(args.corrections))
    return WordVectors.in_shared_folder(vocabulary)


def _show_class_counts(scored: DataFrame) -> None:
    class_cols = [name for name in ("target", "prediction") if name in scored.columns]
    scored.groupBy(class_cols).count().orderBy(class_cols).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quillcast")
    parser.add_argument(
        "--master", help="the Spark master, if the Spark configuration names none"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output",
        help="where the query stores its files, or else a new Parquet folder for its rows",
    )

    fit_city = add_command(
        "fit-city", _fit_city, "labels", "features", "test-features", "city"
    )
    fit_city.add_argument("--predictors", nargs="+", default=PREDICTORS)
    fit_city.add_argument(
        "--forecast", help="a CSV folder for the expected cases of the test rows"
    )

    add_command("head", _head, "file").add_argument("--rows", type=int, default=10)
    add_command("load", _load, "folder", "output")
    add_command("forecast", _forecast, "coefficients", "features", "output")
    add_command("build-embeddings", _build_embeddings, "vectors", "output")
    add_command("spell", _spell, "embeddings", "output").add_argument(
        "--questions", nargs="+", required=True
    )
    split = add_command("split", _split, "questions", "holdout")
    split.add_argument(
        "--unlabelled", help="a CSV folder for rows without a valid target"
    )

    train = add_command(
        "train",
        _train,
        "questions",
        "embeddings",
        "checkpoints",
        "history",
        "holdout",
        "report",
    )
    train.add_argument(
        "--encoder", help="saved weights whose encoder and settings stay fixed"
    )
    train.add_argument(
        "--scores", help="a folder for the score of every drawn and validated question"
    )
    train.add_argument(
        "--logit-threshold", type=float, default=ModelSettings.logit_threshold
    )
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        tuple: {"type": int, "nargs": "+"},
    }
    for field in (*fields(TrainingPlan), *fields(TextLimits), *fields(NetworkShape)):
        if field.name != "vector_width":
            kwargs = kwargs_by_type.get(
                type(field.default), {"type": type(field.default)}
            )
            train.add_argument(
                f"--{field.name.replace('_', '-')}", **kwargs, default=argparse.SUPPRESS
            )

    predict = add_command(
        "predict", _predict, "questions", "embeddings", "checkpoints", "output"
    )
    report = add_command(
        "report", _report, "questions", "embeddings", "checkpoints", "output"
    )
    score_folder = add_command(
        "score-folder", _score_folder, "folder", "embeddings", "checkpoints", "output"
    )
    for command_parser in (train, predict, report, score_folder):
        command_parser.add_argument(
            "--corrections",
            help="a table of spelling corrections, as the spell command stores",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Known input errors exit with a message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        args.run(build_session(args.master), args)
    except (
        MissingColumnsError,
        MixedHeadersError,
        NoCheckpointError,
        SettingsChangedError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"quillcast {args.command}: {error}") from error
