"""Isolation Forest outlier scores for journal entries (Liu, Ting and Zhou, ICDM 2008).

An entry that random axis-parallel cuts isolate in few steps is unusual in its combination of
amount, hour, weekday, account and source. Scores near 1 are outliers, near 0.5 ordinary.

Fitting: hashes choose about ``sample`` entries for each tree, so a large input is never copied per tree;
``applyInPandas`` grows one tree per group in NumPy. Only the trees
reach the driver, and their size is bounded by ``trees * (2 * sample - 1)`` nodes whatever the data
size, and they are broadcast to the executors. Scoring is a ``mapInPandas`` pass that walks all
trees for a whole Arrow batch at once.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.draws import uniform
from spendcheck.sources.tables import materialize

# The tree fitting and scoring functions run inside Python workers, which need not have this
# package installed; they are shipped by value with the tasks instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["f_amount", "f_hour", "f_weekday", "f_account", "f_source"]
_NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"
_EULER = 0.5772156649015329


def isolation_features(journal: DataFrame) -> DataFrame:
    """Numeric features per entry: signed log amount, hour, weekday, a stable code of the account
    text, and whether the source is Manual. Missing values take a fixed out-of-range code."""
    amount = F.col("amount")
    # No finite amount has a logarithm beyond 1,000, where infinite ones are put.
    size = F.greatest(F.lit(-1000.0), F.least(F.lit(1000.0), F.signum(amount) * F.log1p(F.abs(amount))))
    account_code = F.pmod(F.xxhash64(F.upper(F.trim("account"))), F.lit(1000)) / F.lit(1000.0)
    return journal.withColumns(
        {
            "f_amount": F.when(amount.isNull() | F.isnan(amount), -2000.0).otherwise(size),
            "f_hour": F.coalesce(F.hour("je_datetime").cast("double"), F.lit(-1.0)),
            "f_weekday": F.coalesce(F.weekday("je_datetime").cast("double"), F.lit(-1.0)),
            "f_account": F.coalesce(account_code, F.lit(-1.0)),
            "f_source": F.when(F.col("source") == "Manual", 1.0).otherwise(0.0),
        }
    )


def average_path(n) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + _EULER) - 2.0 * (n - 1) / n


def _grow(X: np.ndarray, rng: np.random.Generator, max_depth: int):
    feature, threshold, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if depth >= max_depth or len(idx) <= 1:
            return me
        pts = X[idx]
        lo, hi = pts.min(axis=0), pts.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if len(splittable) == 0:
            return me
        f = int(rng.choice(splittable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = pts[:, f] < t
        feature[me], threshold[me] = f, t
        left[me] = node(idx[go_left], depth + 1)
        right[me] = node(idx[~go_left], depth + 1)
        return me

    node(np.arange(len(X)), 0)
    return feature, threshold, left, right, size


def _fit_group(seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        X = pdf.sort_values("je_id")[FEATURES].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        depth = max(1, math.ceil(math.log2(max(len(X), 2))))
        feature, threshold, left, right, size = _grow(X, rng, depth)
        return pd.DataFrame(
            {
                "tree": tree,
                "node": np.arange(len(feature)),
                "feature": feature,
                "threshold": threshold,
                "left": left,
                "right": right,
                "size": size,
            }
        )

    return fit


def tree_samples(features: DataFrame, trees: int, sample: int, seed: int) -> DataFrame:
    """About ``sample`` rows for each ``_tree``, each tree drawing every row with the same chance.

    One draw per row says whether any tree takes it, and which is the first; only the few rows taken are
    then put to the trees after that one.
    """
    chance = min(1.0, sample / max(features.count(), 1))
    drawn = uniform(seed, "iforest.row", "je_id")
    taken = features.where(drawn < 1 - (1 - chance) ** trees)
    first = F.floor(F.log1p(-drawn) / F.lit(math.log1p(-chance) if chance < 1 else -math.inf)).cast("int")
    first = F.least(first, F.lit(trees - 1))
    asked = taken.withColumn("_first", first).withColumn("_tree", F.explode(F.sequence(F.col("_first"), F.lit(trees - 1))))
    later = uniform(seed, "iforest.tree", "_tree", "je_id") < chance
    return asked.where((F.col("_tree") == F.col("_first")) | later).drop("_first")


def fit_isolation_forest(
    features: DataFrame, trees: int = 100, sample: int = 256, seed: int = 42
) -> list[dict]:
    """Grow the forest, each tree from its own ``tree_samples``; returns one dict of node arrays per tree."""
    nodes = (
        tree_samples(features, trees, sample, seed)
        .select("je_id", "_tree", *FEATURES)
        .groupBy("_tree")
        .applyInPandas(_fit_group(seed), schema=_NODE_SCHEMA)
        .toPandas()
    )
    forest = []
    for _, t in nodes.sort_values(["tree", "node"]).groupby("tree"):
        tree = {c: t[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size")}
        # Path-length correction for the points a leaf still holds, once per node.
        tree["leaf_path"] = np.array([average_path(int(s)) for s in tree["size"]])
        forest.append(tree)
    return forest


def _path_lengths(X: np.ndarray, tree: dict) -> np.ndarray:
    feature, threshold = tree["feature"], tree["threshold"]
    left, right = tree["left"], tree["right"]
    rows = np.arange(len(X))
    at = np.zeros(len(X), dtype=np.int64)
    depth = np.zeros(len(X))
    while True:
        f = feature[at]
        inner = f >= 0
        if not inner.any():
            break
        go_left = X[rows, np.maximum(f, 0)] < threshold[at]
        at = np.where(inner, np.where(go_left, left[at], right[at]), at)
        depth += inner
    return depth + tree["leaf_path"][at]


class _Shipped:
    """Holds a value under the same ``.value`` attribute as a broadcast variable."""

    def __init__(self, value):
        self.value = value


def score_isolation_forest(features: DataFrame, forest: list[dict], keep: list[str]) -> DataFrame:
    """Every row with ``anomaly_score`` = 2 ** (-mean path length / c(sample size)).

    The forest is broadcast once per executor (its size is bounded by the number of trees times
    ``2 * sample - 1`` nodes) and each Arrow batch walks all trees with vectorised NumPy.
    """
    norms = [average_path(int(t["size"][0])) or 1.0 for t in forest]
    try:
        shared = features.sparkSession.sparkContext.broadcast((forest, norms))
    except Exception:  # a Spark Connect session has no broadcast variables; ship with the function
        shared = _Shipped((forest, norms))
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in features.select(*keep).schema.fields)

    def score(batches):
        trees, tree_norms = shared.value
        for pdf in batches:
            X = pdf[FEATURES].to_numpy(dtype=float)
            total = np.zeros(len(X))
            for tree, norm in zip(trees, tree_norms):
                total += _path_lengths(X, tree) / norm
            out = pdf[keep].copy()
            out["anomaly_score"] = np.power(2.0, -total / max(len(trees), 1))
            yield out

    return features.select(*keep, *FEATURES).mapInPandas(score, schema=f"{out_schema}, anomaly_score double")


ISOLATION_COLUMNS = ["je_id", "je_datetime", "account", "amount", "created_by", "source"]


def isolation_scores(journal: DataFrame, trees: int = 100, sample: int = 256, seed: int = 42) -> DataFrame:
    """Isolation Forest score for every journal row (repeats kept). The feature table is stored
    once, since counting, fitting and scoring each read it."""
    features = materialize(isolation_features(journal).select(*ISOLATION_COLUMNS, *FEATURES))
    forest = fit_isolation_forest(features, trees, sample, seed)
    return score_isolation_forest(features, forest, ISOLATION_COLUMNS)


def isolation_top_outliers(scored: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring entries (ties by ``je_id``), as a review list."""
    return scored.orderBy(F.col("anomaly_score").desc(), F.col("je_id").asc()).limit(k)
