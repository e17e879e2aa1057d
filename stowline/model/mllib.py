"""Wrappers for MLlib's random forest model, split thresholds and bootstrap sampling.

Whenever PySpark lists a forest's parameters it also evaluates the cached ``trees`` attribute, which
costs on the order of a hundred JVM calls per tree. Overriding it as a plain property avoids this.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    when,
)

from stowline.operators.concurrency import run_concurrently
from stowline.operators.sizing import local_frame
from stowline.sources.schemas import schema_of
from stowline.sources.scratch import create_scratch_dir, scratch_scope

_NODE_DATA = "ml.tree.DecisionTreeModelReadWrite$NodeData"
_TREE_METADATA = "ml.tree.impl.DecisionTreeMetadata"
_ENCODERS = "sql.catalyst.encoders.AgnosticEncoders"
_FOREST_ONLY_PARAMS = [
    "numTrees",
    "featureSubsetStrategy",
    "bootstrap",
    "subsamplingRate",
]
_TREES_PER_CALL = 10
_MIN_THRESHOLD_SAMPLE_ROWS = 10_000


class Node(NamedTuple):
    """A decision tree node, where ``split`` is ``(feature, threshold)``, or ``None`` for a leaf.

    Rows go ``left`` if the feature value is at most the threshold.
    """

    split: tuple[int, float] | None
    left: int
    right: int
    class_counts: list[float]


class Forest(RandomForestClassificationModel):
    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees

    @classmethod
    def read_from(cls, spark: SparkSession, path: str) -> Forest:
        forest = cls(
            RandomForestClassificationModel.read().session(spark)._jread.load(path)
        )
        forest._transfer_params_from_java()
        return forest

    def nodes(self) -> Iterator[list[Node]]:
        """Yield each tree's nodes in id order, root first, fetching whole trees per JVM call."""
        jvm = SparkContext._jvm
        node_data = _spark_object(_NODE_DATA)
        to_java_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava
        gson = jvm.com.google.gson.Gson()
        for trees in batched(self._java_obj.trees(), _TREES_PER_CALL):
            node_lists = [
                to_java_list(node_data.build(tree.rootNode(), 0)._1()) for tree in trees
            ]
            for nodes in json.loads(gson.toJson(node_lists)):
                yield [_parse_node(fields) for fields in nodes]


class ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> Forest:
        return Forest(java_model)

    def split_thresholds(
        self, train_df: DataFrame, num_classes: int
    ) -> list[list[float]]:
        """Return each feature's candidate split thresholds in ascending order."""
        jvm = SparkContext._jvm
        estimator = self._to_java()

        def extract_instances(df: DataFrame) -> JavaObject:
            return _spark_object("ml.util.DatasetUtils").extractInstances(
                estimator, df._jdf, jvm.scala.Option.apply(num_classes)
            )

        strategy = estimator.getOldStrategy(
            jvm.PythonUtils.toScalaMap({}),
            num_classes,
            _spark_object("mllib.tree.configuration.Algo").Classification(),
            estimator.getOldImpurity(),
        )
        # The metadata needs only the weights and the feature count, so skip building real vectors.
        empty_vector = _empty_feature_vector(train_df)
        empty_instances = extract_instances(
            train_df.withColumn("features", empty_vector)
        )
        metadata = _spark_object(_TREE_METADATA).buildMetadata(
            empty_instances, strategy
        )
        sampled_features = when(
            self._sets_thresholds(train_df, metadata.numExamples()), col("features")
        )
        instances = extract_instances(
            train_df.withColumn("features", sampled_features.otherwise(empty_vector))
        )
        java_splits = _spark_object("ml.tree.impl.RandomForest").findSplits(
            instances, metadata, self.getSeed()
        )
        splits_by_feature = json.loads(jvm.com.google.gson.Gson().toJson(java_splits))
        return [
            [split["threshold"] for split in splits] for splits in splits_by_feature
        ]

    def _sets_thresholds(self, train_df: DataFrame, row_count: int) -> Column:
        """Return a predicate for the rows in MLlib's threshold sample, of fixed expected size."""
        fraction = max(self.getMaxBins() ** 2, _MIN_THRESHOLD_SAMPLE_ROWS) / row_count
        if fraction >= 1:
            return lit(True)
        spark = train_df.sparkSession
        ids_jdf = train_df.select(monotonically_increasing_id())._jdf
        seed = _spark_class("util.random.XORShiftRandom")(self.getSeed()).nextInt()
        sampled_rdd = ids_jdf.rdd().sample(False, fraction, seed)
        sampled_ids = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, ids_jdf.schema()), spark
        ).collect()
        return expr(
            f"monotonically_increasing_id() IN ({','.join(f'{n}L' for (n,) in sampled_ids)})"
        )

    def with_draws(self, df: DataFrame) -> DataFrame:
        """Add a ``draws`` column with the row's count in each tree's bootstrap sample."""
        jvm, spark = SparkContext._jvm, df.sparkSession
        bagged_point = _spark_object("ml.tree.impl.BaggedPoint")
        scala_none = jvm.scala.Option.empty()
        default_weight_fn = getattr(bagged_point, "convertToBaggedRDD$default$5")()
        sampling_args = (
            self.getSubsamplingRate(),
            self.getNumTrees(),
            self.getBootstrap(),
        )
        bagged_rdd = bagged_point.convertToBaggedRDD(
            df._jdf.rdd(), *sampling_args, default_weight_fn, self.getSeed()
        )

        def make_field(name: str, encoder: JavaObject) -> JavaObject:
            metadata = _spark_class("sql.types.Metadata").empty()
            return _spark_class(f"{_ENCODERS}$EncoderField")(
                name, encoder, True, metadata, scala_none, scala_none
            )

        int_encoder = _spark_object(f"{_ENCODERS}$PrimitiveIntEncoder")
        fields = [
            make_field("datum", _spark_class("sql.Encoders").row(df._jdf.schema())),
            make_field(
                "subsampleCounts",
                _spark_class(f"{_ENCODERS}$ArrayEncoder")(int_encoder, False),
            ),
        ]
        encoder = _spark_class(f"{_ENCODERS}$ProductEncoder")(
            bagged_rdd.elementClassTag(), jvm.PythonUtils.toSeq(fields), scala_none
        )
        bagged_df = DataFrame(
            spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
        )
        return bagged_df.select("datum.*", col("subsampleCounts").alias("draws"))

    def model_of(
        self, nodes_df: DataFrame, num_features: int, num_classes: int
    ) -> Forest:
        """Build a forest from nodes that follow MLlib's saved-model schema."""
        spark = nodes_df.sparkSession
        num_trees = self.getNumTrees()
        params = [
            (param.name, value) for param, value in self.extractParamMap().items()
        ]

        def build_metadata_json(
            model_type: str, *excluded_params: str, **extra_metadata: int
        ) -> str:
            metadata = {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": self.uid,
                "paramMap": {
                    name: value for name, value in params if name not in excluded_params
                },
                "defaultParamMap": {},
            }
            return json.dumps(metadata | extra_metadata)

        forest_json = build_metadata_json(
            "RandomForest",
            numFeatures=num_features,
            numClasses=num_classes,
            numTrees=num_trees,
        )
        tree_json = build_metadata_json("DecisionTree", *_FOREST_ONLY_PARAMS)
        metadata_df = local_frame(spark, [(forest_json,)], "value string")
        tree_rows = [(tree, tree_json, 1.0) for tree in range(num_trees)]
        trees_metadata_df = local_frame(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        with scratch_scope(spark):
            model_dir = create_scratch_dir(spark, "forest")
            run_concurrently(
                spark,
                lambda: metadata_df.write.text(f"{model_dir}/metadata"),
                lambda: trees_metadata_df.coalesce(1).write.parquet(
                    f"{model_dir}/treesMetadata"
                ),
                lambda: nodes_df.write.parquet(f"{model_dir}/data"),
            )
            return Forest.read_from(spark, model_dir)


def feature_sampling_order(tree_ids: Iterable[int]) -> list[int]:
    """Return the tree ids in the order MLlib samples features for their new nodes."""
    jvm = SparkContext._jvm
    mutable_map = jvm.scala.collection.mutable.HashMap()
    mutable_map.addAll(jvm.PythonUtils.toScalaMap(dict.fromkeys(tree_ids, 0)))
    immutable_map = getattr(jvm.scala.collection.immutable.Map, "from")(mutable_map)
    return json.loads(immutable_map.keysIterator().mkString("[", ",", "]"))


def _empty_feature_vector(df: DataFrame) -> Column:
    """Return a constant, empty sparse vector with the size declared in ``features`` metadata."""
    num_features = df.schema["features"].metadata["ml_attr"]["num_attrs"]
    vector_json = json.dumps(
        {"vector": {"type": 0, "size": num_features, "indices": [], "values": []}}
    )
    return from_json(lit(vector_json), schema_of(vector=VectorUDT()))["vector"]


def _spark_class(name: str) -> JavaClass:
    return getattr(SparkContext._jvm, f"org.apache.spark.{name}")


def _spark_object(name: str) -> JavaObject:
    return getattr(_spark_class(f"{name}$"), "MODULE$")


def _parse_node(fields: dict) -> Node:
    left = fields["leftChild"]
    right = fields["rightChild"]
    split = fields["split"]
    split_rule = (
        None
        if left < 0
        else (split["featureIndex"], split["leftCategoriesOrThreshold"][0])
    )
    return Node(split_rule, left, right, fields["impurityStats"])
