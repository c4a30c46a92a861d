"""Run the built-in queries and the end-to-end workflows from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from txnlens.jobs.end_to_end import (
    run_experiments,
    run_fraud_tree,
    run_tree_and_forest,
    score_exports,
)
from txnlens.jobs.loading import compute_file_totals, load_exports
from txnlens.plans.catalog import all_queries
from txnlens.session import build_session
from txnlens.sources.exports import read_export_lines
from txnlens.sources.published import PublishedTable
from txnlens.sources.tables import read_table, stream_table
from txnlens.streaming.retraining import start_live_scoring
from txnlens.trees.multiway import TreeSettings
from txnlens.trees.nodes import RangeColumns
from txnlens.trees.store import ModelStore


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnlens", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_cmd_list
    )

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="the folder that holds the Parquet tables")
    query.add_argument(
        "--output", help="publish the whole result here; the first rows are shown"
    )
    query.add_argument(
        "--folder", help="where the query keeps its tables and resumes from"
    )
    query.set_defaults(run=_cmd_query)

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "source", help="CSV export files, or a .parquet table of their lines"
    )
    io_parser.add_argument(
        "output", help="the folder under which the results are published"
    )

    load = commands.add_parser(
        "load", parents=[io_parser], help="load exports into a typed table"
    )
    load.set_defaults(run=_load)

    tree = commands.add_parser(
        "fraud-tree", parents=[io_parser], help="train and test the tree"
    )
    tree.add_argument("--buckets", type=int, default=TreeSettings.buckets)
    tree.add_argument("--max-depth", type=int, default=TreeSettings.max_depth)
    tree.add_argument("--max-nodes", type=int, default=TreeSettings.max_nodes)
    tree.add_argument("--train-fraction", type=float, default=0.8)
    tree.add_argument(
        "--relative-error", type=float, default=0.01, help="0 gives exact cuts"
    )
    tree.set_defaults(run=_cmd_fraud_tree)

    compare = commands.add_parser(
        "tree-and-forest", parents=[io_parser], help="compare the two models"
    )
    compare.add_argument("--test-fraction", type=float, default=0.1)
    compare.set_defaults(run=_cmd_tree_and_forest)

    experiments = commands.add_parser(
        "experiments", parents=[io_parser], help="compare all models"
    )
    experiments.add_argument(
        "--key", default="line_id", help="the field by which lines are split"
    )
    experiments.add_argument("--train-percents", type=int, nargs="+", default=[90, 80])
    experiments.add_argument(
        "--relative-error", type=float, default=0.01, help="0 gives exact cuts"
    )
    experiments.set_defaults(run=_cmd_experiments)

    score = commands.add_parser(
        "score", parents=[io_parser], help="score with a stored model"
    )
    score.add_argument("--models", required=True, help="the folder of stored models")
    score.add_argument("--name", default="fraud_tree")
    score.add_argument(
        "--observed", action="store_true", help="only within the training ranges"
    )
    score.set_defaults(run=_cmd_score)

    live = commands.add_parser(
        "live", help="keep scoring the feed and retraining on it"
    )
    live.add_argument("data_dir", help="the folder that holds txn_log and txn_feed")
    live.add_argument("folder", help="where scores, models and progress are kept")
    live.add_argument("--score-every", default="10 seconds")
    live.add_argument("--retrain-every", default="1 day")
    live.add_argument(
        "--once", action="store_true", help="end after catching up with the feed"
    )
    live.set_defaults(run=_cmd_live)
    return parser


def _cmd_list(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _cmd_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    options = {"folder": args.folder} if args.folder else {}
    if options and "folder" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} stores nothing, so it takes no --folder; try --output"
        )
    spark = build_session()
    result_df = query(spark, args.data_dir, **options)
    if args.output:
        result_df = PublishedTable(spark, args.output).publish(result_df)
    result_df.show()


def _load(args: argparse.Namespace) -> None:
    lines_df = read_export_lines(build_session(), args.source)
    compute_file_totals(load_exports(lines_df, args.output)).show()


def _cmd_fraud_tree(args: argparse.Namespace) -> None:
    settings = TreeSettings(args.buckets, args.max_depth, args.max_nodes)
    spark = build_session()
    run = run_fraud_tree(
        spark,
        args.source,
        args.output,
        settings,
        args.train_fraction,
        args.relative_error,
    )
    run.splits.show()
    run.report.show(vertical=True)


def _cmd_tree_and_forest(args: argparse.Namespace) -> None:
    run = run_tree_and_forest(
        build_session(), args.source, args.output, args.test_fraction
    )
    run.report.show()
    run.confusion.show()


def _cmd_experiments(args: argparse.Namespace) -> None:
    options = {"percents": args.train_percents, "relative_error": args.relative_error}
    run_experiments(
        build_session(), args.source, args.output, args.key, **options
    ).report.show()


def _cmd_score(args: argparse.Namespace) -> None:
    spark = build_session()
    ranges = RangeColumns.OBSERVED if args.observed else RangeColumns.GAPLESS
    scored_df = score_exports(
        spark, args.source, ModelStore(spark, args.models), args.name, ranges
    )
    PublishedTable(spark, args.output).publish(scored_df).groupBy(
        "prediction"
    ).count().show()


def _cmd_live(args: argparse.Namespace) -> None:
    spark = build_session()
    log_df = read_table(spark, args.data_dir, "txn_log")
    feed_df = stream_table(spark, args.data_dir, "txn_feed")
    if args.once:
        for stream in start_live_scoring(log_df, feed_df, args.folder, None, None):
            stream.awaitTermination()
    else:
        start_live_scoring(
            log_df, feed_df, args.folder, args.score_every, args.retrain_every
        )
        spark.streams.awaitAnyTermination()
