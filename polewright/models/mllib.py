"""MLlib-compatible feature binning, random sampling and model serialisation.

PySpark does not expose MLlib's binning or feature sampling, so this module calls the JVM classes directly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from polewright.runtime.scratch import new_scratch_path
from polewright.runtime.session import records_to_dataframe

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Sampling:
    """The per-feature bin ``thresholds`` and random samples that ``regressor`` would use on ``vectors_df``."""

    def __init__(self, regressor: GBTRegressor, vectors_df: DataFrame) -> None:
        jvm = vectors_df.sparkSession._jvm

        def get_spark_class(name: str) -> Any:
            return getattr(jvm, f"org.apache.spark.{name}")

        def get_spark_object(name: str) -> Any:
            return getattr(get_spark_class(f"{name}$"), "MODULE$")

        self._seed = regressor.getSeed()
        self._row_share = float(regressor.getSubsamplingRate())
        self._node_seeds = getattr(jvm, "java.util.Random")
        self._generator = get_spark_class("util.random.XORShiftRandom")()
        strategy = get_spark_class("mllib.tree.configuration.Strategy").defaultStrategy(
            "Regression"
        )
        strategy.setMaxBins(regressor.getMaxBins())
        num_classes = getattr(jvm, "scala.Option").empty()
        instances = get_spark_object("ml.util.DatasetUtils").extractInstances(
            regressor._to_java(), vectors_df._jdf, num_classes
        )
        metadata = get_spark_class("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
            instances, strategy, 1, regressor.getFeatureSubsetStrategy()
        )
        self._features_per_node = metadata.numFeaturesPerNode()
        splits = get_spark_object("ml.tree.impl.RandomForest").findSplits(
            instances, metadata, self._seed
        )
        self.thresholds = [
            np.array([split.threshold() for split in feature_splits])
            for feature_splits in splits
        ]

    def row_is_drawn(self, tree_index: int) -> str:
        """Return a tree's SQL sampling predicate. The sample depends on ``vectors_df``'s partitioning and row order."""
        return f"rand({self._seed + tree_index + 1}L) < {self._row_share}D"

    def drawn_features(self, tree_index: int) -> Iterator[list[int]]:
        """Yield the candidate split features for each successive node, using reservoir sampling."""
        seed_rng = self._node_seeds(self._seed + tree_index)
        subset_size = self._features_per_node
        while True:
            self._generator.setSeed(seed_rng.nextLong())
            reservoir = list(range(subset_size))
            for feature in range(subset_size, len(self.thresholds)):
                if (
                    slot := int(self._generator.nextDouble() * (feature + 1))
                ) < subset_size:
                    reservoir[slot] = feature
            yield reservoir


def build_gbt_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: Sequence[tuple[float, list[dict]]],
    num_features: int,
) -> GBTRegressionModel:
    """Build a standard MLlib GBT model from one (weight, node records) pair per tree."""
    params = {param.name: value for param, value in regressor.extractParamMap().items()}

    def build_metadata_json(
        class_name: str, param_map: dict[str, Any], **extra: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": regressor.uid, "paramMap": param_map, "defaultParamMap": {}}
            | extra
        )

    model_metadata = build_metadata_json(
        "GBTRegressionModel", params, numFeatures=num_features, numTrees=len(trees)
    )
    tree_metadata = build_metadata_json("DecisionTreeRegressionModel", {})
    weights = (
        {"treeID": tree_id, "metadata": tree_metadata, "weights": weight}
        for tree_id, (weight, _) in enumerate(trees)
    )
    nodes = (
        {"treeID": tree_id, "nodeData": node}
        for tree_id, (_, tree) in enumerate(trees)
        for node in tree
    )

    path = new_scratch_path(spark, "trees")
    records_to_dataframe(spark, [{"value": model_metadata}], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    records_to_dataframe(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    tree_metadata_df = records_to_dataframe(
        spark, weights, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    return GBTRegressionModel.load(path)
