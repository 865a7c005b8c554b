"""Spark ML tree internals that have no Python wrapper: split thresholds, random sampling and model assembly."""

import json
from collections.abc import Sequence
from functools import lru_cache
from threading import Lock

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import literal

# Approximate sample size that Spark uses to find split thresholds.
_ROWS_FOR_THRESHOLDS = 10_000
_NODE_ARRAY = "[Lorg.apache.spark.ml.tree.DecisionTreeModelReadWrite$NodeData;"
_DRAWING = Lock()


def candidate_thresholds(
    estimator: GBTClassifier | RandomForestClassifier, inputs: DataFrame
) -> list[np.ndarray]:
    """Return the estimator's candidate split thresholds per feature, in ascending order. Raises on invalid input."""
    jvm = SparkContext._jvm
    estimator._transfer_params_to_java()
    java_estimator = estimator._java_obj
    instances = _get_scala_object("ml.util.DatasetUtils").extractInstances(
        java_estimator, inputs._jdf, jvm.scala.Some(2)
    )
    instances = instances.retag(
        jvm.java.lang.Class.forName("org.apache.spark.ml.feature.Instance")
    )
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = _get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = _get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    splits_by_feature = json.loads(jvm.com.google.gson.Gson().toJson(splits))
    return [
        np.array([split["threshold"] for split in feature_splits], float)
        for feature_splits in splits_by_feature
    ]


def draw_threshold_sample(
    spark: SparkSession, seed: int, sizes: Sequence[int]
) -> tuple[float, DataFrame]:
    """Return the fraction Spark samples to find two-bin thresholds, and each sampled row's ``part`` and ``example``."""
    fraction = min(1.0, _ROWS_FOR_THRESHOLDS / sum(sizes))
    placeholder_jdf = _build_placeholder_rows(spark, sizes)._jdf
    rng = SparkContext._jvm.org.apache.spark.util.random.XORShiftRandom(seed)
    sampled_rdd = placeholder_jdf.rdd().sample(False, fraction, rng.nextInt())
    return fraction, DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, placeholder_jdf.schema()),
        spark,
    )


def draw_bootstrap_sample(
    spark: SparkSession, estimator: RandomForestClassifier, sizes: Sequence[int]
) -> DataFrame:
    """Return a row per bootstrap draw for the given partition sizes. ``place`` indexes by example, then by tree."""
    jvm = SparkContext._jvm
    num_trees = estimator.getNumTrees()
    encoders = jvm.org.apache.spark.sql.Encoders
    pair_encoder = encoders.tuple(encoders.INT(), encoders.INT())
    placeholder_df = _build_placeholder_rows(
        spark, [size * num_trees for size in sizes]
    ).selectExpr("0 AS key", "example AS place")
    pair_rdd = jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        getattr(placeholder_df._jdf, "as")(pair_encoder).javaRDD()
    )
    # sampleByKey is the only Spark sampler that seeds its partitions the way a random forest does.
    sampled_rdd = pair_rdd.sampleByKey(True, {0: 1.0}, estimator.getSeed() + 1)
    return DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd.rdd(), pair_encoder).toDF(),
        spark,
    ).selectExpr("_2 AS place")


@lru_cache(maxsize=1024)
def feature_draws(seed: int, nodes: int, features: int, wanted: int) -> list[list[int]]:
    """Return the ``wanted`` features Spark samples for each of the first ``nodes`` it splits in a tree or forest."""
    subsets = np.tile(np.arange(wanted), (nodes, 1))
    if wanted < features:
        with _DRAWING:
            states = np.array(_initial_rng_states(seed, nodes), np.int64).view(
                np.uint64
            )
        for feature in range(wanted, features):
            uniform = ((_next_bits(states, 26) << 27) + _next_bits(states, 27)) / 2**53
            indices = (uniform * (feature + 1)).astype(int)
            subsets[indices < wanted, indices[indices < wanted]] = feature
    return subsets.tolist()


@lru_cache(maxsize=1024)
def tree_order(trees: frozenset[int]) -> list[int]:
    """Return the trees in the order Spark splits their nodes, which is Scala map iteration order."""
    scala_map = SparkContext._jvm.scala.collection.mutable.HashMap()
    for tree in trees:
        scala_map.update(tree, tree)
    keys = scala_map.toMap(
        getattr(getattr(SparkContext._jvm, "scala.$less$colon$less$"), "MODULE$").refl()
    ).keysIterator()
    return json.loads(keys.mkString("[", ",", "]"))


def assembled(
    estimator: GBTClassifier,
    trees: Sequence[Sequence[dict]],
    weights: Sequence[float],
    features: int,
) -> GBTClassificationModel:
    """Build a GBT model with the estimator's params from tree nodes in Spark's persistence format."""
    jvm = SparkContext._jvm
    new_array = SparkContext._gateway.new_array
    ml = jvm.org.apache.spark.ml
    parser = jvm.com.google.gson.Gson()
    node_array_class = jvm.java.lang.Class.forName(_NODE_ARRAY)
    reader = _get_scala_object("ml.tree.DecisionTreeModelReadWrite")
    tree_class = ml.regression.DecisionTreeRegressionModel
    java_trees = new_array(tree_class, len(trees))
    java_weights = new_array(jvm.double, len(trees))
    for index, (nodes, weight) in enumerate(zip(trees, weights, strict=True)):
        root = reader.buildTreeFromNodes(
            parser.fromJson(json.dumps(nodes), node_array_class), "variance"
        )
        java_trees[index], java_weights[index] = tree_class(
            f"{estimator.uid}_{index}", root, features
        ), float(weight)
    model = GBTClassificationModel(
        ml.classification.GBTClassificationModel(
            estimator.uid, java_trees, java_weights, features
        )
    )
    return estimator._copyValues(model)


def assembled_forest(
    estimator: RandomForestClassifier, trees: Sequence[Sequence[dict]], features: int
) -> RandomForestClassificationModel:
    """Build a binary random forest model from tree nodes, as ``assembled`` does for GBT."""
    jvm, uid = SparkContext._jvm, estimator.uid
    classification = jvm.org.apache.spark.ml.classification
    parser = jvm.com.google.gson.Gson()
    node_array_class = jvm.java.lang.Class.forName(_NODE_ARRAY)
    tree_class = classification.DecisionTreeClassificationModel
    reader = _get_scala_object("ml.tree.DecisionTreeModelReadWrite")
    java_trees = SparkContext._gateway.new_array(tree_class, len(trees))
    for index, nodes in enumerate(trees):
        root = reader.buildTreeFromNodes(
            parser.fromJson(json.dumps(nodes), node_array_class), "gini"
        )
        java_trees[index] = tree_class(f"{uid}_{index}", root, features, 2)
    model = RandomForestClassificationModel(
        classification.RandomForestClassificationModel(uid, java_trees, features, 2)
    )
    return estimator._copyValues(model)


def _build_placeholder_rows(spark: SparkSession, sizes: Sequence[int]) -> DataFrame:
    """Build placeholder rows. Spark samples by partition and row position, so the real data need not be scanned."""
    # A range generates rows lazily, whereas exploding a sequence would hold all of a task's rows in memory.
    max_size = max(sizes)
    range_df = spark.range(0, len(sizes) * max_size, 1, len(sizes))
    indexed_df = range_df.selectExpr(
        f"id DIV {max_size} AS part", f"int(id % {max_size}) AS example"
    )
    return indexed_df.filter(f"example < {literal(list(sizes))}[int(part)]")


@lru_cache(maxsize=32)
def _initial_rng_states(seed: int, nodes: int) -> list[int]:
    """Return each node's initial RNG state. A forest needs too many random numbers to fetch each from the JVM."""
    jvm = SparkContext._jvm
    seeds = json.loads(
        jvm.java.util.Arrays.toString(jvm.java.util.Random(seed).longs(nodes).toArray())
    )
    return list(map(_get_scala_object("util.random.XORShiftRandom").hashSeed, seeds))


def _next_bits(states: np.ndarray, bits: int) -> np.ndarray:
    states ^= states << 21
    states ^= states >> 35
    states ^= states << 4
    return states & (2**bits - 1)


def _get_scala_object(name: str):
    return getattr(getattr(SparkContext._jvm, f"org.apache.spark.{name}$"), "MODULE$")
