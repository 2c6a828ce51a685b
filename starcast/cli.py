"""Command-line interface: ``python -m starcast COMMAND ...``."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starcast.models.embeddings import EmbeddingSettings
from starcast.models.factors import load_factors
from starcast.models.methods import Method
from starcast.operators.overlap import NO_CAP
from starcast.operators.vector_search import EXACT
from starcast.plans.prediction import (
    predict_files,
    recommend_files,
    score_files,
    validate_files,
)
from starcast.plans.training import train_from_files, read_training_history
from starcast.queries.catalog import discover_queries, summary
from starcast.schema import REQUEST_EVENT_SCHEMA
from starcast.session import build_session
from starcast.sources.files import (
    overwrite_table,
    require_disjoint_paths,
    require_inputs,
)
from starcast.sources.rating_csv import BadLineError
from starcast.streaming.ingest import load_rating_files
from starcast.streaming.runner import MAX_BATCH_BYTES, read_event_stream
from starcast.streaming.serving import serve_factors

_RATINGS_HELP = "a rating CSV file, folder or pattern"
_REQUESTS_HELP = "a CSV file, folder or pattern of pairs to score"
_MODEL_HELP = "the folder of a saved model"
_OUTPUT_HELP = "the folder to write"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a message and status 1 on an invalid path, or on a malformed line in strict mode."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(f"starcast {args.command}", dict(args.conf)), args)
    except (FileNotFoundError, FileExistsError, BadLineError) as error:
        parser.exit(1, f"starcast: {error}\n")


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a method on rating files and write a prediction for each requested pair."""
    options = _csv_options(args) | _neighbor_options(args)
    predict_files(
        spark, args.training, args.requests, args.case, args.output, **options
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the root mean squared error of all three methods against the validation files' stars."""
    rmse_df = validate_files(
        spark, args.training, args.validation, **_neighbor_options(args)
    )
    print(json.dumps(rmse_df.first().asDict()))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train embeddings on rating files with named columns, or resume doing so, and print each epoch's error."""
    settings = EmbeddingSettings(
        dim=args.dim, epochs=args.epochs, learning_rate=args.learning_rate
    )
    train_from_files(spark, args.training, args.output, settings, strict=args.strict)
    for epoch in read_training_history(spark, args.output).orderBy("epoch").collect():
        print(json.dumps(epoch.asDict()))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a saved model's prediction for each requested pair."""
    score_files(spark, args.model, args.requests, args.output, **_csv_options(args))


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each user's highest-scoring businesses under a saved model, leaving out those they have rated."""
    recommend_files(
        spark, args.model, args.ratings, args.output, n=args.count, recall=args.recall
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each rating file that arrives in a folder into a table, exactly once."""
    require_inputs(spark, args.inbox)
    require_disjoint_paths(spark, args.output, args.inbox)
    load_rating_files(spark, args.inbox, args.output, args.interval).wait()


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer each score request that arrives in a folder with a saved model, exactly once."""
    require_inputs(spark, args.inbox)
    require_disjoint_paths(spark, args.output, args.inbox, args.model)
    requests = read_event_stream(
        spark, args.inbox, REQUEST_EVENT_SCHEMA, args.batch_bytes
    )
    serve_factors(
        requests, load_factors(spark, args.model), args.output, args.interval
    ).wait()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder, and show its first rows or write them all."""
    require_inputs(spark, args.data)
    query = discover_queries()[args.name]
    if args.output:
        require_disjoint_paths(spark, args.output, args.data)
        overwrite_table(query(spark, args.data), args.output)
    else:
        query(spark, args.data).show(truncate=40)


def _csv_options(args: argparse.Namespace) -> dict:
    return {
        "quarantine_path": args.quarantine,
        "legacy_format": not args.plain_csv,
        "strict": args.strict,
    }


def _neighbor_options(args: argparse.Namespace) -> dict:
    return {"approximate": args.approximate, "k": args.neighbors}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast",
        description="Predict the stars that users would give businesses.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        return subparser

    predict = add_command(
        "predict", _predict, training=_RATINGS_HELP, requests=_REQUESTS_HELP
    )
    predict.add_argument(
        "case",
        type=int,
        choices=[m.value for m in Method],
        help="1 ALS, 2 user-based, 3 item-based",
    )
    predict.add_argument("output", help=_OUTPUT_HELP)

    validate = add_command(
        "validate",
        _validate,
        training=_RATINGS_HELP,
        validation=f"{_REQUESTS_HELP}, with their true stars",
    )

    train = add_command("train", _train, training=_RATINGS_HELP, output=_OUTPUT_HELP)
    defaults = EmbeddingSettings()
    train.add_argument(
        "--dim",
        type=_positive_number_parser(int),
        default=defaults.dim,
        help="numbers per vector",
    )
    train.add_argument(
        "--epochs",
        type=_positive_number_parser(int),
        default=defaults.epochs,
        help="passes over the ratings",
    )
    train.add_argument(
        "--learning-rate",
        type=_positive_number_parser(float),
        default=defaults.learning_rate,
        help="the step size",
    )

    score = add_command(
        "score", _score, model=_MODEL_HELP, requests=_REQUESTS_HELP, output=_OUTPUT_HELP
    )

    recommend = add_command(
        "recommend",
        _recommend,
        model=_MODEL_HELP,
        ratings=_RATINGS_HELP,
        output=_OUTPUT_HELP,
    )
    recommend.add_argument(
        "--count",
        type=_positive_number_parser(int),
        default=10,
        help="businesses per user",
    )
    recommend.add_argument(
        "--recall",
        type=_positive_number_parser(float),
        default=EXACT,
        help="below 1, trade accuracy for speed",
    )

    watch = add_command(
        "watch",
        _watch,
        inbox="the folder to watch for rating CSV files",
        output=_OUTPUT_HELP,
    )
    serve = add_command(
        "serve",
        _serve,
        model=_MODEL_HELP,
        inbox="the folder to watch for Parquet requests",
        output=_OUTPUT_HELP,
    )
    serve.add_argument(
        "--batch-bytes",
        type=_positive_number_parser(int),
        default=MAX_BATCH_BYTES,
        help="the most input per batch",
    )

    query = add_command("query", _query)
    queries = discover_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("data", help="the data folder")
    query.add_argument("--output", help="write the result to this folder as Parquet")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        [
            "queries:",
            *(f"  {name}: {summary(query_fn)}" for name, query_fn in queries.items()),
        ]
    )

    for subparser in (predict, validate):
        exclusive_group = subparser.add_mutually_exclusive_group()
        exclusive_group.add_argument(
            "--approximate",
            action="store_true",
            help="in case 2, summarize more than 1,000 raters",
        )
        exclusive_group.add_argument(
            "--neighbors",
            type=_positive_number_parser(int),
            default=NO_CAP,
            help="use only so many, the strongest",
        )
    for subparser in (predict, score):
        subparser.add_argument(
            "--quarantine", help="where bad lines go (default: OUTPUT.rejected)"
        )
        subparser.add_argument(
            "--plain-csv",
            action="store_true",
            help="no spaces in the header, and LF line ends",
        )
    for subparser in (predict, train, score):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad line instead of setting it aside",
        )
    for subparser in (watch, serve):
        subparser.add_argument(
            "--interval",
            help="keep running and look for input this often, such as '1 minute'",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _positive_number_parser(number_type: type) -> Callable[[str], float]:
    def number(text: str) -> float:
        if not number_type(text) > 0:
            raise argparse.ArgumentTypeError(f"{text} is not positive")
        return number_type(text)

    return number
