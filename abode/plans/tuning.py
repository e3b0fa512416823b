"""Choosing boosting settings by cross-validated log loss.

``ListingModel`` wraps the whole model (recipe, tree inputs, per-class
boosting) as one Spark ML estimator, so ``CrossValidator`` refits the feature
state inside every fold and no fold's labels leak into another's features.
Folds come from a hash of listing_id, so they do not depend on partitioning.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.functions import CLASSES
from abode.plans.common import RECIPE_COLUMNS, fit_rows
from abode.plans.model import BOOST, InterestBoost, TreeInputs
from abode.plans.recipe import FEATURES, fit_recipe
from abode.plans.stages import ConfiguredParams, declare_param
from abode.session import finish_run, key_of, new_run, work_dir
from abode.sources.files import save_table

# The settings searched: depth, number of trees and learning rate.
GRID = {"max_depth": [5, 7], "n_trees": [300, 500], "learning_rate": [0.05, 0.1, 0.2]}
FOLDS = 3


class ListingModel(Estimator, ConfiguredParams):
    """Recipe + tree inputs + per-class boosting as one estimator; the fitted
    model adds ``probability`` (vector of low, medium, high)."""

    maxDepth = declare_param("maxDepth", "tree depth", TypeConverters.toInt)
    maxIter = declare_param("maxIter", "boosting rounds", TypeConverters.toInt)
    stepSize = declare_param("stepSize", "learning rate", TypeConverters.toFloat)

    def __init__(self, maxDepth=5, maxIter=500, stepSize=0.05):
        super().__init__()
        self._setDefault(maxDepth=5, maxIter=500, stepSize=0.05)
        self._configure(maxDepth=maxDepth, maxIter=maxIter, stepSize=stepSize)

    def _fit(self, df: DataFrame) -> "ListingModelFit":
        recipe_model = fit_recipe(df, passthrough=("listing_id", "interest_code"))
        feats = recipe_model.transform(df)
        inputs = TreeInputs(FEATURES).fit(feats)
        boost = InterestBoost(maxDepth=self._get("maxDepth"), maxIter=self._get("maxIter"),
                              stepSize=self._get("stepSize"),
                              featureFraction=BOOST["feature_fraction"]).fit(inputs.transform(feats))
        return ListingModelFit(PipelineModel(stages=list(recipe_model.stages) + [inputs, boost]))


class ListingModelFit(Model):
    def __init__(self, pipeline: PipelineModel):
        super().__init__()
        self.pipeline = pipeline

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(df)
        probs = scored.select(
            "listing_id", array_to_vector(F.array(*CLASSES)).alias("probability"),
            F.col("predicted").cast("double").alias("prediction"),
        )
        return df.join(probs, "listing_id")


def cross_validate(train: DataFrame, grid: dict | None = None, folds: int = FOLDS,
                   parallelism: int = 2) -> DataFrame:
    """One row per setting: max_depth, n_trees, learning_rate, cv_log_loss and
    ``best`` (smallest loss; ties to smaller depth, fewer trees, smaller rate)."""
    grid = grid or GRID
    est = ListingModel()
    builder = ParamGridBuilder()
    builder.addGrid(est.maxDepth, grid["max_depth"]).addGrid(est.maxIter, grid["n_trees"])
    builder.addGrid(est.stepSize, grid["learning_rate"])
    maps = builder.build()
    data = train.withColumn("_fold", F.pmod(F.xxhash64("listing_id"), F.lit(folds)).cast("int")).withColumn(
        "_label", F.col("interest_code").cast("double"))
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss", labelCol="_label",
                                                  probabilityCol="probability", eps=1e-15)
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=evaluator, foldCol="_fold",
                        parallelism=parallelism)
    fitted = cv.fit(data)
    rows = []
    for pm, loss in zip(maps, fitted.avgMetrics):
        rows.append((pm[est.maxDepth], pm[est.maxIter], float(pm[est.stepSize]), float(loss)))
    best = min(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    spark = train.sparkSession
    return spark.createDataFrame(
        [(d, n, r, loss, (d, n, r, loss) == best) for d, n, r, loss in rows],
        "max_depth int, n_trees int, learning_rate double, cv_log_loss double, best boolean",
    )


def tune_interest_model(spark: SparkSession, root: str, grid: dict | None = None) -> DataFrame:
    """Cross-validated log loss of each setting on the labelled training split;
    the chosen setting is also written beside the model."""
    result = cross_validate(fit_rows(spark, root, RECIPE_COLUMNS), grid)
    run = new_run(spark, work_dir(spark, "tuning", key_of(root)))
    save_table(result, f"{run}/settings")
    finish_run(spark, run)
    return result


def grid_size(grid: dict | None = None) -> int:
    grid = grid or GRID
    return len(list(itertools.product(*grid.values())))
