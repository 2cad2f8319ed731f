"""Tree ensembles trained by Spark, flattened into arrays for use inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       RandomForestClassifier)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_SAMPLE = 20_000


class FlatTrees(NamedTuple):
    """All nodes of all trees. A row goes left where its feature is at most the threshold;
    a leaf is its own left and right child. ``logistic``: the sum of the trees' values is
    half the logarithm of the odds, else it is a probability."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    logistic: bool

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[every, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-2 * total)) if self.logistic else total


def constant(probability: float) -> FlatTrees:
    """A model that gives every row the same probability."""
    zero = np.zeros(1, np.int64)
    return FlatTrees(zero, zero, zero, zero, np.array([probability]), zero, 0, False)


def flatten(model) -> FlatTrees:
    """The nodes of a gradient-boosted or random-forest model for labels 0 and 1."""
    boosted = isinstance(model, GBTClassificationModel)
    nodes, roots = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        if node.subtreeDepth() == 0:
            value = node.prediction() if boosted else node.impurityStats().prob(1.0)
            nodes.append((0, 0.0, at, at, weight * value))
        else:
            nodes.append(None)
            left, right = add(node.leftChild(), weight), add(node.rightChild(), weight)
            nodes[at] = (node.split().featureIndex(), node.split().threshold(), left, right, 0.0)
        return at

    weights = model.treeWeights if boosted else [1 / model.getNumTrees] * model.getNumTrees
    for tree, weight in zip(model.trees, weights, strict=True):
        roots.append(add(tree._call_java("rootNode"), weight))
    columns = [np.array(c) for c in zip(*nodes, strict=True)]
    return FlatTrees(*columns, np.array(roots), model.getMaxDepth(), boosted)


def train(labelled: DataFrame, boosted: bool) -> FlatTrees:
    """Fit gradient-boosted trees or a random forest to ``features`` (array) and ``label``.

    Both work on histograms of the features. At most TRAINING_SAMPLE rows are used: those
    with the smallest ``draw``, a random number. With one label alone, or no rows, the model
    is a constant.
    """
    rows = (labelled.select("draw", "features", F.col("label").cast("double").alias("label"))
            .orderBy("draw", "features", "label").limit(TRAINING_SAMPLE).collect())
    labels = {r.label for r in rows}
    if len(labels) < 2:
        return constant(labels.pop() if labels else 0.5)
    sample = labelled.sparkSession.createDataFrame(
        [(Vectors.dense(r.features), r.label) for r in rows], ["features", "label"]).coalesce(2)
    if boosted:
        fit = GBTClassifier(maxIter=20, maxDepth=4, maxBins=64, stepSize=0.3, seed=1)
    else:
        fit = RandomForestClassifier(numTrees=30, maxDepth=6, maxBins=64, seed=1)
    return flatten(fit.fit(sample))
