"""Forecasting models: feature assembly, scaling and a regression forest as one pipeline.

Two presets:

* ``change`` predicts the next close minus this close from the eight change
  features; the price forecast is ``close + prediction``.
* ``level`` predicts the next close directly from lagged levels and moving averages.

Features are divided by their sample standard deviation over the training rows
(``StandardScaler`` without centring).  Fitting repartitions the training rows by
key into a fixed number of partitions and sorts them, so the same seed and data
give the same forest.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.features import CHANGE_FEATURES, LEVEL_FEATURES

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Preset:
    name: str
    features: tuple[str, ...]
    label: str
    model_type: str = "random_forest"
    settings: dict = field(default_factory=dict)

    def with_settings(self, **settings) -> "Preset":
        return replace(self, settings={**self.settings, **settings})


CHANGE = Preset(
    "change",
    tuple(CHANGE_FEATURES),
    "label",
    settings={"num_trees": 50, "max_depth": 10, "feature_subset_strategy": "sqrt", "subsampling_rate": 0.7},
)
LEVEL = Preset(
    "level",
    tuple(LEVEL_FEATURES),
    "label_original",
    settings={"num_trees": 50, "max_depth": 6, "feature_subset_strategy": "all", "subsampling_rate": 1.0},
)
PRESETS = {"change": CHANGE, "level": LEVEL}


def regressor(preset: Preset, seed: int = DEFAULT_SEED):
    s = preset.settings
    common = {"featuresCol": "features", "labelCol": preset.label, "predictionCol": "prediction"}
    if preset.model_type == "random_forest":
        return RandomForestRegressor(
            numTrees=int(s["num_trees"]),
            maxDepth=int(s["max_depth"]),
            featureSubsetStrategy=str(s["feature_subset_strategy"]),
            subsamplingRate=float(s["subsampling_rate"]),
            seed=seed,
            # Walking the trees again at each level gives the same forest as keeping every row's
            # node in each tree, which takes several times the memory of the rows and fills the disk.
            cacheNodeIds=False,
            **common,
        )
    if preset.model_type == "gbt":
        return GBTRegressor(
            maxIter=int(s["max_iter"]), maxDepth=int(s["max_depth"]), stepSize=float(s["step_size"]), seed=seed,
            cacheNodeIds=False, **common,
        )
    if preset.model_type == "linear_regression":
        return LinearRegression(regParam=float(s.get("reg_param", 0.0)), elasticNetParam=float(s.get("elastic_net_param", 0.0)), **common)
    raise ValueError(f"unknown model type {preset.model_type}")


def build_pipeline(preset: Preset, seed: int = DEFAULT_SEED) -> Pipeline:
    """Assembler, unit-deviation scaler (no centring) and the regressor, in that order."""
    assembler = VectorAssembler(inputCols=list(preset.features), outputCol="features_assembled")
    scaler = StandardScaler(inputCol="features_assembled", outputCol="features", withStd=True, withMean=False)
    return Pipeline(stages=[assembler, scaler, regressor(preset, seed)])


def complete(rows: DataFrame, preset: Preset) -> Column:
    cond = F.lit(True)
    for c in preset.features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def fit(train: DataFrame, preset: Preset = CHANGE, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit the preset's pipeline on training rows only, in a row layout that is repeatable for one setting of shuffle partitions."""
    keys = [c for c in ("series", "pos") if c in train.columns] or list(preset.features)
    cols = sorted({*keys, *preset.features, preset.label})
    rows = train.where(complete(train, preset) & F.col(preset.label).isNotNull()).select(*cols)
    partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return build_pipeline(preset, seed).fit(rows)


def price_forecast(preset: Preset) -> Column:
    """Price forecast from the model output: close plus change, or the level itself."""
    return F.col("close") + F.col("prediction") if preset.label == "label" else F.col("prediction")


def score(model: PipelineModel, rows: DataFrame, preset: Preset = CHANGE) -> DataFrame:
    """Add ``prediction`` and ``forecast``; rows with a missing feature get nulls, not an error.

    All rows go through the model in one pass: an incomplete feature vector is
    zero-filled for the model and its prediction is nulled afterwards.  A filter
    would instead be pushed below the projections that compute the features and
    repeat them once per feature.
    """
    ok = "_complete"
    kept = {f"_kept_{f}": F.col(f) for f in preset.features}
    marked = rows.withColumn(ok, complete(rows, preset)).withColumns(kept)
    filled = marked.withColumns({f: F.when(F.col(ok), F.col(f)).otherwise(F.lit(0.0)) for f in preset.features})
    scored = model.transform(filled).drop("features_assembled", "features")
    scored = scored.withColumn("prediction", F.when(F.col(ok), F.col("prediction")))
    restored = scored.withColumns({f: F.col(f"_kept_{f}") for f in preset.features}).drop(ok, *kept)
    return restored.withColumn("forecast", price_forecast(preset))


def save(model: PipelineModel, path: str) -> str:
    """Write the fitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The nodes of a saved forest as rows: tree, node, split and the mean label of its training rows."""
    nodes = spark.read.parquet(f"{path}/stages/*RandomForest*/data")
    n = F.col("nodeData")
    return nodes.select(
        F.col("treeID").alias("tree_id"),
        n["id"].alias("node_id"),
        (n["leftChild"] < 0).alias("is_leaf"),
        n["prediction"].alias("prediction"),
        n["impurity"].alias("impurity"),
        n["gain"].alias("gain"),
        n["rawCount"].alias("n_rows"),
        n["leftChild"].alias("left_child"),
        n["rightChild"].alias("right_child"),
        F.when(n["leftChild"] >= 0, n["split"]["featureIndex"]).alias("feature_index"),
        F.when(n["leftChild"] >= 0, n["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
    )


def forest_importances(model: PipelineModel, preset: Preset = CHANGE) -> list[tuple[str, int, float]]:
    """Impurity-decrease importance of each feature, normalised to sum to 1 (0 without splits)."""
    imp = model.stages[-1].featureImportances.toArray()
    total = float(imp.sum())
    return [(f, i, float(imp[i]) / total if total > 0 else 0.0) for i, f in enumerate(preset.features)]
