"""Decision trees fitted by Spark ML, read as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One condition on the way down a tree: feature number, threshold, and whether values up to it pass.
Step = tuple[int, float, bool]


def _is_leaf(node: Any) -> bool:
    return node.getClass().getSimpleName() == "LeafNode"


def root_nodes(forest: Any) -> list[Any]:
    """The root node of every tree of a fitted forest or boosted model."""
    return [tree._call_java("rootNode") for tree in forest.trees]


def paths(node: Any, so_far: tuple[Step, ...] = ()) -> list[tuple[Step, ...]]:
    """The conditions that lead to each node below ``node``."""
    found = [so_far] if so_far else []
    if not _is_leaf(node):
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        found += paths(node.leftChild(), (*so_far, (feature, threshold, True)))
        found += paths(node.rightChild(), (*so_far, (feature, threshold, False)))
    return found


def condition(steps: Sequence[Step], features: Sequence[Column]) -> Column:
    """A path as one conjunctive rule."""
    rule = F.lit(True)
    for feature, threshold, up_to in steps:
        rule = rule & (features[feature] <= threshold if up_to else features[feature] > threshold)
    return rule


def prediction(node: Any, features: Sequence[Column]) -> Column:
    """The value of the leaf that the features reach."""
    if _is_leaf(node):
        return F.lit(float(node.prediction()))
    passes = features[node.split().featureIndex()] <= node.split().threshold()
    return F.when(passes, prediction(node.leftChild(), features)).otherwise(prediction(node.rightChild(), features))
