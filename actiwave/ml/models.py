"""Classifier families on MLlib and the translation of logged search parameters.

Inputs are complete feature rows; the target is indexed on the training rows
(most frequent label first, ties alphabetically).  Training rows are hash
partitioned on their id and sorted, so a fit depends only on the rows, not on
the order or partitioning they arrived in.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.ml import boosting

FAMILIES = ("gradient_boosting", "random_forest", "extra_trees")
SEED = 42

# Parameters that every family takes, and those of single families.
SHARED_PARAMS = {"n_estimators", "max_depth", "max_features", "min_samples_leaf", "min_weight_fraction_leaf",
                 "min_impurity_decrease", "class_weight"}
OWN_PARAMS = {"gradient_boosting": {"learning_rate", "subsample"}, "random_forest": {"max_samples"}, "extra_trees": {"max_samples"}}


def label_indexer(train: DataFrame, label_col: str = "label") -> StringIndexerModel:
    """Index labels by descending training frequency, ties alphabetically; unseen labels get the last index."""
    return StringIndexer(inputCol=label_col, outputCol="_label_idx", stringOrderType="frequencyDesc",
                         handleInvalid="keep").fit(train.where(F.col(label_col).isNotNull()))


def default_params(family: str) -> dict:
    if family == "gradient_boosting":
        return {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1}
    if family in ("random_forest", "extra_trees"):
        return {"n_estimators": 100}
    raise ValueError(f"unknown model family {family!r}")


def _feature_subset(value) -> str:
    if value in (None, "all", "auto"):
        return "all"
    if value in ("sqrt", "log2"):
        return value
    if isinstance(value, (int, float)) and 0 < float(value) <= 1:
        return str(float(value))
    raise ValueError(f"unsupported max_features {value!r}")


def _n_features(value) -> int:
    """How many of the features a node may look at."""
    n = len(spec.FEATURE_NAMES)
    strategy = _feature_subset(value)
    if strategy in ("all", "sqrt", "log2"):
        return {"all": n, "sqrt": math.ceil(math.sqrt(n)), "log2": math.ceil(math.log2(n))}[strategy]
    return max(1, round(float(strategy) * n))


def estimator(family: str, params: dict | None = None, n_train_rows: int | None = None, seed: int = SEED):
    """An MLlib classifier on ``features`` / ``_label_idx`` for one family and parameter set; for boosting, its settings."""
    params = {**default_params(family), **(params or {})}
    bad = set(params) - SHARED_PARAMS - OWN_PARAMS[family]
    if bad:
        raise ValueError(f"parameters that {family} doesn't support: {sorted(bad)}")
    common = {"featuresCol": "features", "labelCol": "_label_idx", "seed": seed}
    if params.get("class_weight") is not None:
        common["weightCol"] = "class_weight"
    depth = int(params.get("max_depth") or 5)
    leaf = params.get("min_samples_leaf", 1)
    if isinstance(leaf, float) and leaf < 1:
        leaf = max(1, math.ceil(leaf * (n_train_rows or 1)))
    common.update(maxDepth=min(depth, 30), minInstancesPerNode=int(leaf))
    if "min_weight_fraction_leaf" in params:
        common["minWeightFractionPerNode"] = min(float(params["min_weight_fraction_leaf"]), 0.499)
    if "min_impurity_decrease" in params:
        common["minInfoGain"] = float(params["min_impurity_decrease"])
    if family == "gradient_boosting":
        return boosting.Settings(
            rounds=int(params["n_estimators"]), depth=common["maxDepth"], step=float(params["learning_rate"]),
            subsample=float(params.get("subsample", 1.0)), features_per_node=_n_features(params.get("max_features")),
            min_rows=common["minInstancesPerNode"], min_weight_share=common.get("minWeightFractionPerNode", 0.0),
            min_gain=common.get("minInfoGain", 0.0), seed=seed,
        )
    if family == "random_forest":
        return RandomForestClassifier(
            numTrees=int(params["n_estimators"]), bootstrap=True,
            subsamplingRate=float(params.get("max_samples", 1.0)),
            featureSubsetStrategy=_feature_subset(params.get("max_features", "sqrt")), **common,
        )
    if family == "extra_trees":
        # The columns are random cuts of the features, so a node that draws a few of them
        # draws random thresholds, one for as many features as it may look at.
        return RandomForestClassifier(
            numTrees=int(params["n_estimators"]), bootstrap=False,
            subsamplingRate=float(params.get("max_samples", 1.0)),
            featureSubsetStrategy=str(_n_features(params.get("max_features", "sqrt"))), **{**common, "featuresCol": "cuts"},
        )
    raise ValueError(f"unknown model family {family!r}")


# Random cut points of each feature that the nodes of extremely randomised trees choose from.
CUTS_PER_FEATURE = 32
# Rows in one partition of a fit; the layout depends on the number of rows alone.
ROWS_PER_PARTITION = 50_000


def constant_array(values: list[int] | list[float], kind: str) -> Column:
    """Numbers as one constant.  A literal for each of thousands would take seconds to build and plan."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


class ArgMaxMargin(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Index of the one-vs-rest model with the largest positive-class margin; a stage of boosted models saved earlier."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins = F.array(*[vector_to_array(F.col(c))[1] for c in self.getInputCols()])
        best = F.array_max(margins)
        pos = F.array_position(margins, best)
        return dataset.withColumn(self.getOutputCol(), (pos - 1).cast("double"))


class RandomCuts(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Whether each chosen feature exceeds each chosen cut point, as a vector of 0 and 1."""

    positions = Param(Params._dummy(), "positions", "feature of each cut", TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "cut points", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, positions=None, cuts=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = vector_to_array(F.col(self.getInputCol()))
        above = F.zip_with(constant_array(self.getOrDefault(self.positions), "int"), constant_array(self.getOrDefault(self.cuts), "double"),
                           lambda i, cut: (F.get(values, i) > cut).cast("double"))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(above))


class ClassWeights(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """The weight of each row's class; null for classes without one."""

    classes = Param(Params._dummy(), "classes", "class names", TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "weight of each class", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, classes=None, weights=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        at = F.array_position(F.lit(self.getOrDefault(self.classes)), F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), F.get(F.lit(self.getOrDefault(self.weights)), at - 1))


def class_weights(rows: DataFrame, target: str, setting: str | dict[str, float]) -> ClassWeights:
    """Weights by class: "balanced" gives all classes the same total, a dictionary names weights (1 for the others)."""
    counts = {row[target]: row["count"] for row in rows.groupBy(target).count().collect()}
    if setting == "balanced":
        weights = {name: sum(counts.values()) / (len(counts) * n) for name, n in counts.items()}
    elif isinstance(setting, dict):
        weights = {name: float(setting.get(name, 1.0)) for name in counts}
    else:
        raise ValueError(f"unsupported class_weight {setting!r}")
    names = sorted(weights)
    return ClassWeights(inputCol=target, outputCol="class_weight", classes=names, weights=[weights[name] for name in names])


def random_cuts(rows: DataFrame, seed: int) -> RandomCuts:
    """Cut points drawn from the seed, evenly within the range of each feature."""
    names = spec.FEATURE_NAMES
    ends = rows.agg(*[F.struct(F.min(c), F.max(c)) for c in names]).first()
    draw = np.random.RandomState(seed)
    cuts = [float(x) for low, high in ends for x in draw.uniform(low or 0.0, high or 0.0, CUTS_PER_FEATURE)]
    return RandomCuts(inputCol="features", outputCol="cuts", cuts=cuts,
                      positions=[i for i in range(len(names)) for _ in range(CUTS_PER_FEATURE)])


def _boosted_one_vs_rest(rows: DataFrame, indexer: StringIndexerModel, weighting: list[ClassWeights],
                         settings: boosting.Settings, n_rows: int) -> PipelineModel:
    """One boosted model per class on all rows and for all rounds, combined by largest margin."""
    assembler = VectorAssembler(inputCols=spec.FEATURE_NAMES, outputCol="features")
    weighted = weighting[0].transform(rows) if weighting else rows.withColumn("class_weight", F.lit(1.0))
    trees = boosting.fit(assembler.transform(indexer.transform(weighted)), n_rows, len(indexer.labels), settings)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return PipelineModel(stages=[indexer, *weighting, assembler, trees, decode])


def complete_rows(wf: DataFrame) -> DataFrame:
    """Rows whose 65 features are all present, with the features as one vector."""
    cond = F.lit(True)
    for n in spec.FEATURE_NAMES:
        cond = cond & F.col(n).isNotNull()
    return wf.where(cond)


def assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=spec.FEATURE_NAMES, outputCol="features").transform(df)


def stable_layout(df: DataFrame, n_rows: int, least: int = 8) -> DataFrame:
    """Partition and order rows by id so that a seeded fit sees the same layout every time."""
    parts = max(least, -(-n_rows // ROWS_PER_PARTITION))
    return df.repartition(parts, "feature_id").sortWithinPartitions("feature_id")


def fit(train: DataFrame, family: str, params: dict | None = None, seed: int = SEED, target: str = "label") -> PipelineModel:
    """Fit target indexing, class weights, vector assembly, the classifier and label decoding on train rows.

    The saved model keeps its target column and, if ``params`` has a
    ``class_weight``, the weight of each class.
    """
    rows = complete_rows(train).where(F.col(target).isNotNull())
    n_rows = rows.count()
    # Boosting takes many short jobs, so few rows stay together.
    rows = stable_layout(rows, n_rows, 1 if family == "gradient_boosting" else 8)
    clf = estimator(family, params, n_rows, seed)
    indexer = label_indexer(rows, target)
    setting = (params or {}).get("class_weight")
    weighting = [] if setting is None else [class_weights(rows, target, setting)]
    if family == "gradient_boosting":
        return _boosted_one_vs_rest(rows, indexer, weighting, clf, n_rows)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    cuts = [random_cuts(rows, seed)] if family == "extra_trees" else []
    stages = [indexer, *weighting, VectorAssembler(inputCols=spec.FEATURE_NAMES, outputCol="features"), *cuts, clf, decode]
    model = Pipeline(stages=stages).fit(rows.cache())
    rows.unpersist()
    return model


def target_of(model: PipelineModel) -> str:
    """The column that a fitted model predicts."""
    return model.stages[0].getInputCol()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted labels for complete rows (the target may be absent or unseen)."""
    rows = complete_rows(rows)
    if target_of(model) not in rows.columns:
        rows = rows.withColumn(target_of(model), F.lit(None).cast("string"))
    return model.transform(rows)


def parse_params(text: str) -> dict:
    """Trial parameters stored as a JSON object (key order free)."""
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError("trial parameters must be a JSON object")
    return value


def params_text(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
