"""Fitting, comparing, saving, loading and applying the three forecasting models.

Each model is a ``PipelineModel`` that includes its feature assembly (and, for the network,
its scaler), so a saved model scores raw feature rows. The supervised set is persisted once
and shared by all three fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.models.mlp import MLPRegressionModel, MLPRegressor
from barlab.models.scaling import ZScoreScaler
from barlab.operators.metrics import regression_error

MODEL_NAMES = ("random_forest", "boosted_trees", "neural_network")
SEED = 20240101


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 30
    depth: int = 10
    bins: int = 32
    seed: int = SEED
    rows_per_task: int = 4096  # another number is another sample
    scaled: bool = False  # train on features scaled to [0, 1] by the training rows' range


@dataclass(frozen=True)
class BoostSettings:
    rounds: int = 100
    step: float = 0.67
    depth: int = 10
    bins: int = 32
    seed: int = SEED
    rows_per_task: int = 4096


@dataclass(frozen=True)
class NetworkSettings:
    hidden: tuple[int, ...] = (64, 32, 16, 8)
    epochs: int = 164
    batch: int = 8
    learning_rate: float = 0.001
    rows_per_task: int = 4096
    seed: int = SEED


def assembler(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def range_scaler() -> MinMaxScaler:
    """Scales each feature to [0, 1]; a constant feature becomes 0.5."""
    return MinMaxScaler(inputCol="unscaled", outputCol="features")


def assemble_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pack feature columns, in order, into one ``array<double>`` column ``features``."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def forest_pipeline(cols: Sequence[str], s: ForestSettings = ForestSettings()) -> Pipeline:
    """Bootstrap random forest: variance impurity, a third of the features per split."""
    rf = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=s.trees, maxDepth=s.depth,
        maxBins=s.bins, impurity="variance", featureSubsetStrategy="onethird",
        bootstrap=True, subsamplingRate=1.0, seed=s.seed)
    if s.scaled:
        return Pipeline(stages=[assembler(cols, "unscaled"), range_scaler(), rf])
    return Pipeline(stages=[assembler(cols), rf])


def boost_pipeline(cols: Sequence[str], s: BoostSettings = BoostSettings()) -> Pipeline:
    """Squared-error gradient boosting without row or column sampling."""
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", lossType="squared", maxIter=s.rounds,
        stepSize=s.step, maxDepth=s.depth, maxBins=s.bins, subsamplingRate=1.0,
        featureSubsetStrategy="all", minInstancesPerNode=1, seed=s.seed)
    return Pipeline(stages=[assembler(cols), gbt])


def network_estimator(s: NetworkSettings = NetworkSettings(),
                      validation_col: str | None = None) -> MLPRegressor:
    """The SELU network on an assembled ``features`` column."""
    extra = {"validationIndicatorCol": validation_col} if validation_col else {}
    return MLPRegressor(featuresCol="features", labelCol="label", hiddenLayers=list(s.hidden),
                        epochs=s.epochs, batchSize=s.batch, learningRate=s.learning_rate,
                        rowsPerTask=s.rows_per_task, seed=s.seed,
                        **extra)


def with_validation_flag(dataset: DataFrame) -> DataFrame:
    return dataset.withColumn("is_valid", F.col("split") == "test")


# Every partition passes on its sums for all open tree nodes, whatever its rows, at every level of a tree. So
# beyond this number of partitions they get more rows instead, up to a size that a task still holds with ease.
TREE_PARTITIONS = 12
PARTITION_ROWS = 1 << 17


def in_fixed_order(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """The same rows in the same partitions and order, whatever the session's settings.

    Tree training samples rows by partition and position, so only then does a seed repeat
    its result. The number of partitions follows from the number of rows.
    """
    n = rows.count()
    partitions = max(1, min(-(-n // rows_per_task), TREE_PARTITIONS), -(-n // PARTITION_ROWS))
    return rows.repartition(partitions, "symbol", "ts").sortWithinPartitions("symbol", "ts")


def fit_random_forest(dataset: DataFrame, cols: Sequence[str],
                      s: ForestSettings = ForestSettings()) -> PipelineModel:
    train = in_fixed_order(dataset.where(F.col("split") == "train"), s.rows_per_task)
    return forest_pipeline(cols, s).fit(train)


def fit_boosted_trees(dataset: DataFrame, cols: Sequence[str],
                      s: BoostSettings = BoostSettings()) -> PipelineModel:
    train = in_fixed_order(dataset.where(F.col("split") == "train"), s.rows_per_task)
    return boost_pipeline(cols, s).fit(train)


def fit_network(dataset: DataFrame, cols: Sequence[str],
                s: NetworkSettings = NetworkSettings()) -> PipelineModel:
    """Scaler fitted on train rows only; test rows are evaluated each epoch, never trained on."""
    train = dataset.where(F.col("split") == "train")
    scaler = ZScoreScaler(inputCols=list(cols)).fit(train)
    scaled = scaler.transform(with_validation_flag(dataset))
    rest = Pipeline(stages=[assembler(cols), network_estimator(s, "is_valid")])
    fitted = rest.fit(scaled)
    return PipelineModel(stages=[scaler, *fitted.stages])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return model.transform(df).select(*keep, "prediction")


def test_predictions(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """symbol, ts, label, prediction for the test rows."""
    return predict(model, dataset.where(F.col("split") == "test"), ["symbol", "ts", "label"])


def boosted_history(model: PipelineModel, dataset: DataFrame) -> list[tuple[int, float, float]]:
    """Train and test mean squared error after every boosting round."""
    gbt = model.stages[-1]
    assembled = model.stages[0].transform(dataset)
    train = gbt.evaluateEachIteration(assembled.where(F.col("split") == "train"), "squared")
    valid = gbt.evaluateEachIteration(assembled.where(F.col("split") == "test"), "squared")
    return [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(train, valid))]


def network_history(model: PipelineModel) -> list[tuple[int, float, float]]:
    mlp = next(s for s in model.stages if isinstance(s, MLPRegressionModel))
    return mlp.history()


HISTORY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("valid_loss", T.DoubleType()),
])


def importance_frame(spark, models: dict[str, PipelineModel], cols: Sequence[str]) -> DataFrame:
    """model, feature, importance (share of total impurity reduction), rank (ties share)."""
    rows = []
    for name, model in models.items():
        imp = model.stages[-1].featureImportances.toArray()
        total = float(imp.sum()) or 1.0
        rows += [(name, c, float(v) / total) for c, v in zip(cols, imp)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc())
    return df.withColumn("rank", F.rank().over(w).cast("int"))


def baseline_error(dataset: DataFrame) -> float:
    """Test RMSE of always predicting the mean training label."""
    mean_label = dataset.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    test = dataset.where(F.col("split") == "test")
    return regression_error(test.withColumn("prediction", F.lit(mean_label))).first()["rmse"]


def compare(predictions: dict[str, DataFrame], dataset: DataFrame,
            baseline: float | None = None) -> DataFrame:
    """Per model: test rows, test RMSE and the RMSE of predicting the mean training label.

    Reports that share their rows pass in one ``baseline_error``; added up anew, it could
    differ in the last digit.
    """
    base_rmse = baseline_error(dataset) if baseline is None else baseline
    parts = [
        regression_error(p).select(F.lit(name).alias("model"), F.col("n").alias("test_rows"),
                                   "rmse", F.lit(base_rmse).alias("baseline_rmse"))
        for name, p in predictions.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def save_models(models: dict[str, PipelineModel], path: str) -> None:
    for name, model in models.items():
        model.write().overwrite().save(f"{path}/{name}")


def load_models(path: str, names: Sequence[str] = MODEL_NAMES) -> dict[str, PipelineModel]:
    return {name: PipelineModel.load(f"{path}/{name}") for name in names}


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
