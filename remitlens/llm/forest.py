"""Random forest trained with Spark ML, with NumPy inference inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from remitlens.sources import scratch


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees as parallel arrays. A leaf's child indices point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class leaf probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.positive_share[nodes].mean(axis=1)


def fit_forest(examples: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Fit a forest on `features` and a boolean `label`. `trees` and `depth` bound its size."""
    vectors = examples.select(
        array_to_vector(col("features")).alias("features"), col("label").cast("double")
    )
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        vectors
    )
    with scratch.scope():
        path = f"{scratch.create_scratch_folder(examples.sparkSession)}/forest"
        model.save(path)
        saved_nodes = examples.sparkSession.read.parquet(f"{path}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = saved_nodes.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(leftChild < 0, id, leftChild) AS left",
            "if(rightChild < 0, id, rightChild) AS right",
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5)",
        ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, feature, threshold, left, right, positive_share = (
        column.to_numpy() for column in nodes.columns
    )
    root_offsets = np.arange(len(ids)) - ids
    return Forest(
        np.unique(root_offsets),
        feature,
        threshold,
        root_offsets + left,
        root_offsets + right,
        positive_share,
    )
