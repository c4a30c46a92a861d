"""End-to-end workflows that start from CSV exports.

``source`` is the path to the export files or a Parquet table of their lines; see
``read_export_lines``. Results are published under ``output``, and ``<output>/models`` is a
``ModelStore``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlens.jobs.experiments import STANDARD_SETTINGS, ExperimentConfig, run_trials
from txnlens.jobs.loading import classify_lines, get_loaded_transactions
from txnlens.operators.evaluation import (
    OUTCOMES,
    REPORT_METRICS,
    confusion_matrix,
    outcome_counts,
    outcome_counts_by_model,
    with_metrics,
)
from txnlens.operators.frames import project, repartition_if_small, union_all
from txnlens.operators.information import information_gain, rank_features
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.operators.profile import class_profile
from txnlens.operators.splits import holdout_split, random_split, split_summary
from txnlens.schema import LABEL, NUMERIC_FEATURES, TREE_FEATURES, Features
from txnlens.session import new_run_folder
from txnlens.sources.exports import parse_labelled_records, read_export_lines
from txnlens.sources.published import PublishedTable
from txnlens.trees.mllib import binary_tree, fit_classifiers, random_forest
from txnlens.trees.multiway import TreeSettings, fit_multiway_tree
from txnlens.trees.nodes import RangeColumns, publish_trees
from txnlens.trees.scoring import TreeScorer
from txnlens.trees.store import ModelStore


@dataclass(frozen=True)
class FraudTreeRun:
    """Tables published by ``run_fraud_tree``. ``nodes`` holds the stored ``fraud_tree`` model."""

    splits: DataFrame
    nodes: DataFrame
    scored: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class TreeAndForestRun:
    """Tables published by ``run_tree_and_forest``, excluding the two stored models."""

    scored: DataFrame
    report: DataFrame
    confusion: DataFrame


@dataclass(frozen=True)
class ExperimentsRun:
    """Tables published by ``run_experiments``: the nodes of all multiway trees, and the report."""

    nodes: DataFrame
    report: DataFrame


def run_fraud_tree(
    spark: SparkSession,
    source: str,
    output: str,
    settings: TreeSettings = TreeSettings(),
    train_fraction: float = 0.8,
    relative_error: float = 0.01,
) -> FraudTreeRun:
    """Randomly split the trainable rows, fit a multiway tree and evaluate it on the test set.

    A test row outside the ranges seen in training gets no prediction. It is counted as
    ``unscored`` and excluded from the metrics.
    """

    def publish(name: str, df: DataFrame) -> DataFrame:
        return PublishedTable(spark, f"{output}/{name}").publish(df)

    trainable_df = _read_trainable_rows(spark, source, TREE_FEATURES)
    split_df = publish("rows", random_split(trainable_df, "line_id", train_fraction))
    summary_df = publish("splits", split_summary(split_df))
    split_counts = {row.split: row for row in summary_df.collect()}

    train_df = split_df.filter("split = 'train'")
    test_df = split_df.filter("split = 'test'")
    root = fit_multiway_tree(train_df, TREE_FEATURES, settings, relative_error)
    nodes_df = ModelStore(spark, f"{output}/models").save(
        "fraud_tree", [root], TREE_FEATURES
    )
    scorer = TreeScorer.trained(spark, {"fraud_tree": root})
    scored_df = publish("scored", scorer.score(test_df, RangeColumns.OBSERVED))

    report_df = project(
        with_metrics(outcome_counts(scored_df)),
        f"{split_counts['all'].n}L AS usable_rows",
        f"{split_counts['all'].frauds}L AS frauds",
        f"{split_counts['train'].n}L AS train_rows",
        f"{split_counts['test'].n}L AS test_rows",
        "left_out AS unscored",
        *OUTCOMES,
        *(name for name in REPORT_METRICS if name != "roc_area"),
        roc_area="round(roc_area, 5)",
    )
    return FraudTreeRun(summary_df, nodes_df, scored_df, publish("report", report_df))


def run_tree_and_forest(
    spark: SparkSession, source: str, output: str, test_fraction: float = 0.1
) -> TreeAndForestRun:
    """Compare a binary tree and a random forest on one holdout set, using numeric features only."""

    def publish(name: str, df: DataFrame) -> DataFrame:
        return PublishedTable(spark, f"{output}/{name}").publish(df)

    trainable_df = publish(
        "rows", _read_trainable_rows(spark, source, NUMERIC_FEATURES)
    )
    split_df = holdout_split(trainable_df, "line_id", test_fraction)
    train_df = split_df.filter("split = 'train'")
    test_df = split_df.filter("split = 'test'")
    fitted = fit_classifiers(
        train_df, NUMERIC_FEATURES, "line_id", [binary_tree(), random_forest()]
    )
    models = dict(zip(("binary_tree", "random_forest"), fitted))
    for name, model in models.items():
        ModelStore(spark, f"{output}/models").save(
            name, model.trees(spark), NUMERIC_FEATURES
        )
    score_dfs = [
        project(
            model.score(test_df),
            "line_id",
            LABEL,
            "prediction",
            "probability",
            model=f"'{name}'",
        )
        for name, model in models.items()
    ]
    scored_df = publish("scored", union_all(score_dfs))

    train_rows = f"{models['binary_tree'].train_rows}L"
    test_rows = " + ".join(OUTCOMES)
    report_df = project(
        with_metrics(outcome_counts_by_model(scored_df, list(models))),
        "model",
        f"{train_rows} + {test_rows} AS usable_rows",
        f"{train_rows} AS train_rows",
        f"{test_rows} AS test_rows",
        *OUTCOMES,
        "accuracy",
        "f1",
    )
    report_df = publish("report", report_df)
    confusion_df = publish("confusion", confusion_matrix(report_df, ["model"]))
    return TreeAndForestRun(scored_df, report_df, confusion_df)


def run_experiments(
    spark: SparkSession,
    source: str,
    output: str,
    key: str = "line_id",
    features: Features = TREE_FEATURES,
    settings: Sequence[TreeSettings] = tuple(STANDARD_SETTINGS),
    percents: Sequence[int] = (90, 80),
    relative_error: float = 0.01,
) -> ExperimentsRun:
    """Train and evaluate multiway trees, a binary tree and a random forest; see ``run_trials``.

    The train/test split uses ``key``: either the line ID or a grouping field such as an account,
    which keeps each group in the same split. Multiway trees are named after their node limit.
    """
    settings_by_name = {
        f"multiway_{setting.max_nodes}": setting for setting in settings
    }
    if not percents or not settings or len(settings_by_name) < len(settings):
        raise ValueError(
            "need a training percentage, and settings with different node limits"
        )
    trainable_df = _read_trainable_rows(
        spark, source, features, [] if key == "line_id" else [key]
    )
    keyed_df = project(trainable_df, "*", split_key=f"coalesce(string({key}), '')")
    df = PublishedTable(spark, f"{output}/rows").publish(keyed_df)
    config = ExperimentConfig("split_key", features, relative_error)
    report_df, trees = run_trials(
        df, settings_by_name, percents, config, row_id="line_id"
    )
    nodes_df = publish_trees(PublishedTable(spark, f"{output}/nodes"), trees)
    return ExperimentsRun(
        nodes_df, PublishedTable(spark, f"{output}/report").publish(report_df)
    )


def score_exports(
    spark: SparkSession,
    source: str,
    store: ModelStore,
    name: str,
    ranges: RangeColumns = RangeColumns.GAPLESS,
) -> DataFrame:
    """Score every export record, labelled or not, with a stored model."""
    records_df = get_loaded_transactions(
        classify_lines(repartition_if_small(read_export_lines(spark, source)))
    )
    return store.score(name, records_df, ranges)


def rank_export_features(
    spark: SparkSession, source: str, num_buckets: int = 10
) -> DataFrame:
    """Rank the six features by information gain over all trainable rows.

    Entropy terms are rounded to five decimal places.
    """
    parsed_table = PublishedTable(spark, new_run_folder(spark, "parsed"))
    df = parsed_table.publish(
        _read_trainable_rows(spark, source, TREE_FEATURES).drop("line_id")
    )
    gains_df = information_gain(df, TREE_FEATURES, num_buckets, term_digits=5)
    ranked_df = rank_features(gains_df, TREE_FEATURES)
    return project(ranked_df, "feature", "feature_rank", "gain", "branches")


def profile_exports(spark: SparkSession, source: str) -> DataFrame:
    """Compute row counts and mean opening balances for the exports.

    Results are reported by type and class, for the fraud rows of each type, and by class.
    """
    fields = Features(("type", "oldbalanceorg"), categorical=("type",))
    records_df = parse_labelled_records(read_export_lines(spark, source), fields)
    return class_profile(records_df, "type", "oldbalanceorg")


def _read_trainable_rows(
    spark: SparkSession,
    source: str,
    features: Features,
    string_cols: Sequence[str] = (),
) -> DataFrame:
    lines_df = repartition_if_small(read_export_lines(spark, source).drop("file_name"))
    return filter_trainable_rows(
        parse_labelled_records(lines_df, features, string_cols), features
    )
