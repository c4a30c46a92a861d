"""Persist trained trees and forests by name for scoring in later runs."""

import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from txnlens.functions.values import literal
from txnlens.operators.frames import project
from txnlens.schema import Features
from txnlens.sources.published import PublishedTable
from txnlens.trees.forest import predict_forest
from txnlens.trees.nodes import Node, RangeColumns, build_node_table
from txnlens.trees.scoring import predict_tree

_MODEL_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class ModelStore:
    """Stores one published node table per model under ``path``. Each save adds a version.

    Model metadata is written to the version's note at save time, so the nodes only need to be
    read for scoring.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")

    def save(self, name: str, roots: Sequence[Node], features: Features) -> DataFrame:
        """Save trained trees as one model, numbered by ``tree_no``, and return its nodes."""
        nodes_df = build_node_table(
            self._spark, {str(tree_no): root for tree_no, root in enumerate(roots)}
        )
        numbered_df = project(nodes_df, "*", tree_no="int(model)")
        return self.save_nodes(
            name, numbered_df.coalesce(1), features, [root.n for root in roots]
        )

    def save_nodes(
        self,
        name: str,
        nodes_df: DataFrame,
        features: Features,
        training_row_counts: Sequence[int] | None = None,
    ) -> DataFrame:
        """Save rows with the ``tree_nodes`` schema as one model and return them as read back.

        ``training_row_counts``, if known, gives the number of rows each tree was trained on.
        """
        select_exprs = (
            f"{literal(name)} AS model" if c == "model" else c for c in nodes_df.columns
        )
        model_df = project(nodes_df, *select_exprs)
        metadata = {
            **asdict(features),
            "schema": model_df.schema.toDDL(),
            "training_rows": training_row_counts,
        }
        return self._table(name).publish(model_df, note=metadata)

    def load(self, name: str, version: int | None = None) -> tuple[DataFrame, Features]:
        """Load a model's nodes and training features, defaulting to the latest version."""
        table = self._table(name)
        if version is None:
            version = table.latest_version()
        metadata = table.note(version)
        features = Features(
            tuple(metadata["names"]), tuple(metadata["categorical"]), metadata["label"]
        )
        return self._table(name, metadata.get("schema")).read(version), features

    def training_rows(self, name: str, version: int | None = None) -> list[int] | None:
        """Return the training row count of each tree in a model, or None if not recorded."""
        return self._table(name).note(version).get("training_rows")

    def score(
        self, name: str, df: DataFrame, ranges: RangeColumns = RangeColumns.GAPLESS
    ) -> DataFrame:
        """Set ``prediction`` and ``probability``; see ``predict_tree`` and ``predict_forest``."""
        version = self._table(name).latest_version()
        nodes_df, features = self.load(name, version)
        row_counts = self.training_rows(name, version)
        tree_count = (
            nodes_df.filter("parent_id IS NULL").count()
            if row_counts is None
            else len(row_counts)
        )
        if tree_count == 1:
            return predict_tree(nodes_df, name, df, ranges, features)
        if ranges is not RangeColumns.GAPLESS:
            raise ValueError("a forest has no observed ranges")
        return predict_forest(nodes_df, name, df, features)

    def _table(self, name: str, schema: str | None = None) -> PublishedTable:
        if not _MODEL_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a model's name must match {_MODEL_NAME_PATTERN.pattern}, got {name!r}"
            )
        return PublishedTable(self._spark, f"{self._path}/{name}", schema)
