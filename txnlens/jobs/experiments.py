"""Experiments that train and compare multiple models.

The trees in an experiment are trained together, so ten trees need no more scans than one.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from txnlens.functions.sampling import assign_fold, in_train_split
from txnlens.functions.values import HOURS_PER_WEEK, literal, period_number, quoted
from txnlens.operators.evaluation import OUTCOMES, outcome_counts_by_model, with_metrics
from txnlens.operators.frames import aggregate, create_local_df, project, union_all
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.operators.profile import distinct_values, fraud_counts
from txnlens.operators.roc import area_under_roc_from_counts, area_under_roc
from txnlens.schema import MONEY_FEATURES, TREE_FEATURES, Features
from txnlens.session import checkpoint
from txnlens.sources.published import PublishedTable
from txnlens.trees.binary import fit_binary_trees
from txnlens.trees.mllib import binary_tree, fit_classifiers, random_forest
from txnlens.trees.multiway import TreeSettings, fit_multiway_trees
from txnlens.trees.nodes import Node, build_node_table, publish_trees
from txnlens.trees.scoring import TreeScorer

# The three standard tree settings, each mapped to its training fraction.
STANDARD_SETTINGS = {
    TreeSettings(buckets=10, max_depth=12, max_nodes=400): 0.8,
    TreeSettings(buckets=5, max_depth=12, max_nodes=200): 0.9,
    TreeSettings(buckets=5, max_depth=6, max_nodes=50): 0.9,
}

# Number of weekly trees that a backtest trains per batch.
WEEKS_PER_PASS = 16

_TEST_COUNT_EXPRS = ("tp + fp + tn + fn AS test_rows", "tp + fn AS test_frauds")
_TRIAL_SCHEMA = (
    "trial string, model string, train_percent int, nodes long, train_rows long"
)
_BACKTEST_SCHEMA = (
    "week_no int, train_rows long, test_rows long, test_frauds long, "
    "tp long, fp long, tn long, fn long, f1 double"
)


@dataclass(frozen=True)
class ExperimentConfig:
    """Configuration shared by all models in an experiment.

    ``key`` is the column used for the train/test split, and ``relative_error`` is the allowed
    approximation error for multiway tree cut points.
    """

    key: str = "txn_id"
    features: Features = TREE_FEATURES
    relative_error: float = 0.0

    def trains(self, train_fraction: float) -> str:
        return in_train_split(quoted(self.key), train_fraction)

    def grow(
        self, df: DataFrame, variants: Mapping[str, tuple[str, TreeSettings]]
    ) -> dict[str, Node]:
        """Fit one multiway tree per named (SQL training filter, settings) pair."""
        roots = fit_multiway_trees(
            df, self.features, [*variants.values()], self.relative_error
        )
        return dict(zip(variants, roots))


def run_parameter_sweep(
    log_df: DataFrame,
    output: str,
    settings: Mapping[TreeSettings, float] = STANDARD_SETTINGS,
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Fit and publish a tree per (settings, training fraction) pair; return counts by depth."""
    spark = log_df.sparkSession
    variants = {
        _model_name(s): (config.trains(fraction), s) for s, fraction in settings.items()
    }
    nodes_df = publish_trees(
        PublishedTable(spark, output), config.grow(log_df, variants)
    )
    levels_df = aggregate(
        nodes_df.filter("n > 0"),
        ["model", "depth"],
        nodes="count(*)",
        leaves="count(stop_reason)",
        n="sum(n)",
    )
    metadata = [
        {"model": _model_name(s), "node_limit": s.max_nodes, "buckets": s.buckets}
        for s in settings
    ]
    models_df = create_local_df(
        spark, metadata, "model string, node_limit int, buckets int"
    )
    columns = ("node_limit", "depth", "buckets", "nodes", "leaves", "n")
    return project(levels_df.join(models_df, "model"), *columns)


def split_ratio_sweep(
    log_df: DataFrame,
    percents: Sequence[int] = (80, 90),
    settings: TreeSettings = TreeSettings(),
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Fit a tree for each training percentage and report metrics on the held-out rows."""
    df = filter_trainable_rows(log_df, config.features)
    train_filters = {str(percent): config.trains(percent / 100) for percent in percents}
    trees = config.grow(
        df, {model: (expr, settings) for model, expr in train_filters.items()}
    )
    test_filters = {model: f"NOT {expr}" for model, expr in train_filters.items()}
    return project(
        _evaluate_trees(trees, config.features, df, test_filters),
        "int(model) AS train_percent",
        "train_rows",
        *_TEST_COUNT_EXPRS,
        *OUTCOMES,
        "precision",
        "recall",
        "f1",
        "accuracy",
        "roc_area",
    )


def compare_models(
    log_df: DataFrame,
    train_percent: int = 80,
    settings: TreeSettings = TreeSettings(),
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Compare a multiway tree, a binary tree and a random forest on the same split and features."""
    report_df, _ = run_trials(
        log_df, {"multiway_tree": settings}, [train_percent], config
    )
    metrics = ("accuracy", "f1", "score_roc_area AS roc_area")
    return project(report_df, "model", "test_rows", "test_frauds", *OUTCOMES, *metrics)


def run_trials(
    log_df: DataFrame,
    settings: Mapping[str, TreeSettings],
    percents: Sequence[int],
    config: ExperimentConfig = ExperimentConfig(),
    row_id: str | None = None,
) -> tuple[DataFrame, dict[str, Node]]:
    """Evaluate named multiway trees, a binary tree and a forest at the first training percentage.

    The first multiway tree is also evaluated at the other ``percents``. Returns a report with one
    row per model and train_percent, and the multiway trees keyed by ``<model>_at_<percent>``.
    ``roc_area`` is the ROC AUC of the predicted labels and ``score_roc_area`` is the ROC AUC of the
    probabilities. A unique ``row_id`` is required only if ``config.key`` is not unique.
    """
    spark = log_df.sparkSession
    features = config.features
    label = config.features.label
    df = filter_trainable_rows(log_df, features)
    train_filters = {percent: config.trains(percent / 100) for percent in percents}
    pairs = [(name, percents[0]) for name in settings] + [
        ([*settings][0], p) for p in percents
    ]
    trials = {f"{name}_at_{percent}": (name, percent) for name, percent in pairs}
    trees = config.grow(
        df, {t: (train_filters[p], settings[name]) for t, (name, p) in trials.items()}
    )
    test_filters = {
        trial: f"NOT {train_filters[percent]}" for trial, (_, percent) in trials.items()
    }
    score_dfs = [
        TreeScorer.trained(spark, trees, features).score(df, only=test_filters)
    ]
    sizes = {
        t: (sum(node.n > 0 for node in root.walk()), root.n)
        for t, root in trees.items()
    }

    train_df = df.filter(train_filters[percents[0]])
    test_df = df.filter(f"NOT {train_filters[percents[0]]}")
    estimators = {"binary_tree": binary_tree(), "random_forest": random_forest()}
    fitted = fit_classifiers(
        train_df, features, row_id or config.key, list(estimators.values())
    )
    for name, model in zip(estimators, fitted):
        trial = f"{name}_at_{percents[0]}"
        trials[trial], sizes[trial] = (name, percents[0]), (
            model.size,
            model.train_rows,
        )
        score_dfs.append(
            project(model.score(test_df).drop("model"), "*", model=literal(trial))
        )

    columns = [column.split()[0] for column in _TRIAL_SCHEMA.split(", ")]
    metadata = [
        dict(zip(columns, (trial, *trials[trial], *sizes[trial]))) for trial in trials
    ]
    scored_df = checkpoint(
        project(union_all(score_dfs), "model", label, "prediction", "probability")
    )
    metrics_df = _evaluate_trials(scored_df, trials, label)
    report_df = create_local_df(spark, metadata, _TRIAL_SCHEMA).join(
        metrics_df, "trial"
    )
    return report_df.drop("trial"), trees


def cross_validate(
    log_df: DataFrame,
    settings: Sequence[TreeSettings] = tuple(STANDARD_SETTINGS),
    num_folds: int = 5,
    config: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Run k-fold cross-validation and report train and test ROC AUC per setting and fold."""
    spark = log_df.sparkSession
    features = config.features
    trainable_df = filter_trainable_rows(log_df, features)
    df = project(
        trainable_df,
        *features.columns,
        row_fold=assign_fold(quoted(config.key), num_folds),
    )
    trials = {
        f"{_model_name(s)}_fold{f}": (s, f) for s in settings for f in range(num_folds)
    }
    trees = config.grow(
        df, {name: (f"row_fold != {f}", s) for name, (s, f) in trials.items()}
    )
    metadata = [
        {
            "model": name,
            "node_limit": s.max_nodes,
            "fold": f,
            "nodes": len([*trees[name].walk()]),
        }
        for name, (s, f) in trials.items()
    ]
    models_df = create_local_df(
        spark, metadata, "model string, node_limit int, fold int, nodes long"
    )

    scorer = TreeScorer.trained(spark, trees, features)
    test_filters = {name: f"row_fold = {fold}" for name, (_, fold) in trials.items()}
    routed_df = scorer.route(df, only=test_filters)
    test_counts_df = checkpoint(fraud_counts(routed_df, ["node_id"], features.label))
    # Training rows need no scoring: the leaves already hold their counts.
    train_counts_df = build_node_table(spark, trees).filter("stop_reason IS NOT NULL")
    columns = ("model", "probability", "n", "frauds")
    counts_df = project(train_counts_df, *columns, is_test="false").union(
        project(
            scorer.look_up(test_counts_df, "model", "probability"),
            *columns,
            is_test="true",
        )
    )
    auc_df = aggregate(
        area_under_roc_from_counts(counts_df, "probability", ["model", "is_test"]),
        ["model"],
        train_rows="sum(if(is_test, 0, frauds + honest))",
        test_rows="sum(if(is_test, frauds + honest, 0))",
        test_frauds="sum(if(is_test, frauds, 0))",
        train_roc_area="max(if(is_test, NULL, roc_area))",
        test_roc_area="max(if(is_test, roc_area, NULL))",
    )
    count_cols = ["train_rows", "test_rows", "test_frauds"]
    report_df = models_df.join(auc_df, "model", "left").fillna(0, count_cols)
    return project(
        report_df,
        "node_limit",
        "fold",
        *count_cols,
        "nodes",
        "train_roc_area",
        "test_roc_area",
    )


def run_weekly_backtest(log_df: DataFrame, max_depth: int = 4) -> DataFrame:
    """Run an expanding-window backtest and report F1 for each week after the first.

    Each week is scored by a binary tree trained on the monetary features of all earlier weeks.
    """
    valid_df = filter_trainable_rows(log_df, MONEY_FEATURES).filter("step >= 1")
    df = project(
        valid_df, *MONEY_FEATURES.columns, week_no=period_number("step", HOURS_PER_WEEK)
    )
    weeks = sorted(row.week_no for row in distinct_values(df, "week_no").collect())
    report_dfs = [create_local_df(log_df.sparkSession, [], _BACKTEST_SCHEMA)]
    for week_batch in batched(map(str, weeks[1:]), WEEKS_PER_PASS):
        train_filters = [f"week_no < {week}" for week in week_batch]
        trees = dict(
            zip(
                week_batch,
                fit_binary_trees(df, MONEY_FEATURES, train_filters, max_depth),
            )
        )
        report_df = _evaluate_trees(
            trees, MONEY_FEATURES, df, {w: f"week_no = {w}" for w in week_batch}
        )
        report_dfs.append(
            project(
                report_df,
                "int(model) AS week_no",
                "train_rows",
                *_TEST_COUNT_EXPRS,
                *OUTCOMES,
                "f1",
            )
        )
    return union_all(report_dfs)


def _evaluate_trees(
    trees: Mapping[str, Node],
    features: Features,
    df: DataFrame,
    test_filters: Mapping[str, str],
) -> DataFrame:
    """Return each tree's train_rows, plus its confusion counts and metrics on its test set."""
    spark = df.sparkSession
    scored_df = TreeScorer.trained(spark, trees, features).score(df, only=test_filters)
    report_df = with_metrics(
        outcome_counts_by_model(scored_df, list(trees), features.label)
    )
    sizes = [{"model": model, "train_rows": root.n} for model, root in trees.items()]
    return report_df.join(
        create_local_df(spark, sizes, "model string, train_rows long"), "model"
    )


def _evaluate_trials(
    scored_df: DataFrame, trials: Iterable[str], label: str
) -> DataFrame:
    auc_df = area_under_roc(scored_df, "probability", ["model"], label)
    auc_df = project(auc_df, "model", score_roc_area="roc_area")
    outcomes_df = outcome_counts_by_model(scored_df, list(trials), label)
    report_df = with_metrics(outcomes_df).join(auc_df, "model", "left")
    metrics = ("precision", "recall", "f1", "accuracy", "roc_area", "score_roc_area")
    return project(report_df, "model AS trial", *_TEST_COUNT_EXPRS, *OUTCOMES, *metrics)


def _model_name(settings: TreeSettings) -> str:
    return (
        f"buckets{settings.buckets}_depth{settings.max_depth}_nodes{settings.max_nodes}"
    )
