"""Reproducible training of MLlib decision trees and random forests.

Categorical features are target-encoded with their training fraud rate. For two classes, the optimal
binary split of the categories is a threshold on that rate, so MLlib needs no bin per category.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from txnlens.functions.values import category_key, literal, quoted
from txnlens.operators.frames import cached, project
from txnlens.operators.prepare import filter_trainable_rows
from txnlens.operators.profile import fraud_counts
from txnlens.operators.skew import look_up
from txnlens.schema import Features
from txnlens.session import checkpoint
from txnlens.sources.scratch import ScratchSpace
from txnlens.trees.nodes import Node

# Fraud is concentrated in the tails of monetary columns, where MLlib's default 32 bins are coarse.
THRESHOLD_BINS = 128

# Pseudo-count that smooths fraud rates toward the overall rate, limiting target leakage from
# rare categories.
_SMOOTHING_ROWS = 10
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 250_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Learner = DecisionTreeClassifier | RandomForestClassifier


@dataclass(frozen=True)
class FraudRateEncoder:
    """Target encoder that maps each category of a feature to its smoothed fraud rate.

    ``size`` is the number of categories, and ``overall`` is the fraud rate across all rows.
    """

    feature: str
    table: DataFrame
    size: int
    overall: float

    @classmethod
    def fit(cls, df: DataFrame, feature: str, label: str, overall_rate: float) -> Self:
        counts = fraud_counts(
            project(df, label, _key=category_key(feature)), ["_key"], label
        )
        rate_expr = f"(frauds + {literal(_SMOOTHING_ROWS * overall_rate)}) / (n + {_SMOOTHING_ROWS})"
        rates_df = checkpoint(project(counts, "_key", _share=rate_expr))
        return cls(feature, rates_df, rates_df.count(), overall_rate)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the fraud rate as ``_share_<feature>``. Unseen categories get the overall rate."""
        keyed_df = project(df, "*", _key=category_key(self.feature))
        rate_column = {
            f"_share_{self.feature}": f"coalesce(_share, {literal(self.overall)})"
        }
        return project(
            look_up(keyed_df, self.table, self.size, ["_key"]),
            *df.columns,
            **rate_column,
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib model. With no training rows, ``model`` is None and all predictions are 0."""

    features: Features
    shares: Sequence[FraudRateEncoder] = ()
    model: DecisionTreeClassificationModel | RandomForestClassificationModel | None = (
        None
    )
    train_rows: int = 0

    @property
    def size(self) -> int:
        """The number of nodes in all trees."""
        if isinstance(self.model, RandomForestClassificationModel):
            return self.model.totalNumNodes
        return self.model.numNodes if self.model else 0

    def score(self, df: DataFrame) -> DataFrame:
        """Set ``prediction`` and the fraud ``probability`` of rows with finite numeric features."""
        df = df.drop("prediction", "probability")
        if self.model is None:
            return project(df, "*", prediction="0", probability="0D")
        scored_df = self.model.transform(
            _assemble_features(_with_fraud_rates(df, self.shares), self.features)
        )
        scored_df = scored_df.withColumn("_share", vector_to_array("_probability")[1])
        return project(
            scored_df, *df.columns, prediction="int(_share > 0.5)", probability="_share"
        )

    def trees(self, spark: SparkSession) -> list[Node]:
        """Convert the model to storable ``Node`` trees. Node counts reflect each tree's sample."""
        if self.features.categorical:
            raise ValueError(
                f"a stored threshold needs a number, got {self.features.categorical}"
            )
        if self.model is None:
            return [Node.from_counts(0, 0)]
        # MLlib exposes its nodes only through the saved model data.
        with ScratchSpace(spark, "mllib") as scratch:
            self.model.save(path := scratch.new_path())
            nodes_df = spark.read.parquet(f"{path}/data")
            is_forest = "treeID" in nodes_df.columns
            columns = ("treeID", "nodeData.*") if is_forest else ("0 AS treeID", "*")
            rows = {
                (row.treeID, row.id): row
                for row in project(nodes_df, *columns).collect()
            }
        return [
            _convert_mllib_tree(rows, tree_id, self.features)
            for tree_id, node_id in sorted(rows)
            if node_id == 0
        ]

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity decrease; all 0 if no tree has a split."""
        if self.model is None:
            return {}
        return dict(
            zip(self.features.names, self.model.featureImportances.toArray().tolist())
        )


def binary_tree(max_depth: int = 4, seed: int = 0) -> Learner:
    """Create a decision tree estimator that uses entropy impurity."""
    return DecisionTreeClassifier(impurity="entropy", maxDepth=max_depth, seed=seed)


def random_forest(max_depth: int = 4, trees: int = 100, seed: int = 0) -> Learner:
    """Create a random forest with Gini impurity, bootstrap sampling and sqrt feature subsets."""
    return RandomForestClassifier(
        numTrees=trees,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        maxDepth=max_depth,
        seed=seed,
    )


def fit_classifiers(
    train_df: DataFrame, features: Features, key: str, learners: Sequence[Learner]
) -> list[Classifier]:
    """Fit each learner on one shared copy of the trainable rows, whose ``key`` must be unique."""
    df = project(filter_trainable_rows(train_df, features), key, *features.columns)
    label = features.label
    num_rows, num_frauds = fraud_counts(df, (), label).first()
    if num_rows == 0:
        return [Classifier(features) for _ in learners]

    params = {
        "featuresCol": "_features",
        "labelCol": label,
        "rawPredictionCol": "",
        "predictionCol": "",
        "probabilityCol": "_probability",
        "maxBins": THRESHOLD_BINS,
    }
    encoders = [
        FraudRateEncoder.fit(df, name, label, num_frauds / num_rows)
        for name in features.categorical
    ]
    encoded_df = project(
        _with_fraud_rates(df, encoders), label, *_inputs(features), _key=quoted(key)
    )
    # MLlib samples by row position. Partitioning and sorting by key makes the samples independent
    # of the file layout, and lets a lost partition be recomputed with identical bootstrap weights.
    num_partitions = max(_MIN_PARTITIONS, math.ceil(num_rows / _ROWS_PER_PARTITION))
    sorted_df = encoded_df.repartition(num_partitions, "_key").sortWithinPartitions(
        "_key"
    )
    with cached(sorted_df.drop("_key")) as cached_df:
        assembled_df = _assemble_features(
            cached_df.withMetadata(label, _BINARY_LABEL_METADATA), features
        )
        models = [
            learner.copy().setParams(**params).fit(assembled_df) for learner in learners
        ]
    return [Classifier(features, encoders, model, num_rows) for model in models]


def _convert_mllib_tree(
    rows: Mapping[tuple[int, int], Row], tree_id: int, features: Features
) -> Node:
    def build_node(node_id: int, **bounds: float) -> tuple[Node, Row]:
        non_frauds, frauds = map(round, rows[tree_id, node_id].impurityStats)
        return (
            Node.from_counts(non_frauds + frauds, frauds, **bounds),
            rows[tree_id, node_id],
        )

    nodes = [build_node(0)]
    for node, row in nodes:
        if row.leftChild >= 0:
            (node.threshold,) = row.split.leftCategoriesOrThreshold
            node.split_feature, node.gain = (
                features.names[row.split.featureIndex],
                row.gain,
            )
            bound = math.nextafter(node.threshold, math.inf)
            left = build_node(row.leftChild, upper_bound=bound)
            right = build_node(row.rightChild, lower_bound=bound)
            node.add_child(left[0], "L")
            node.add_child(right[0], "R")
            nodes += [left, right]
    return nodes[0][0]


def _inputs(features: Features) -> list[str]:
    return [
        f"_share_{name}" if name in features.categorical else name
        for name in features.names
    ]


def _with_fraud_rates(df: DataFrame, encoders: Sequence[FraudRateEncoder]) -> DataFrame:
    return reduce(lambda acc, encoder: encoder.add_to(acc), encoders, df)


def _assemble_features(df: DataFrame, features: Features) -> DataFrame:
    return VectorAssembler(
        inputCols=_inputs(features), outputCol="_features"
    ).transform(df)
