"""MLlib models: stockout classifiers, demand regressors, their metrics and persistence.

Each fitted model is a ``PipelineModel`` that carries its own category
coding (a ``StringIndexer`` fitted on the training rows), flag casts and,
for the logistic regression, the training-set standardization. Saving the
pipeline saves all of them, so scoring later data never refits a coding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.columns import round_half_away
from aislewise.operators.training import (
    CLASSIFIER_INPUTS,
    FLAG_INPUTS,
    FORECAST_CATEGORICALS,
    FORECAST_FLAGS,
    FORECAST_INPUTS,
    LABEL,
    standardization_stats,
)
from aislewise.sources.raw import ensure_checkpoint_dir

FEATURES = "features"
WEIGHT = "weight"

# Encoded names of the stockout inputs inside a fitted pipeline, in input order.
MODEL_INPUTS: tuple[str, ...] = tuple("category_code" if c == "category" else c for c in CLASSIFIER_INPUTS)


# Tasks of a model fit. Forests draw their samples by partition, so a number that depends on the rows alone keeps a fit the
# same on any cluster. Each task holds statistics of many tree nodes, so it should have many rows.
FIT_PARTITIONS = 8
ROWS_A_FIT_TASK = 250_000


def fit_partitions(rows: int) -> int:
    return max(FIT_PARTITIONS, math.ceil(rows / ROWS_A_FIT_TASK))


def fit_layout(df: DataFrame, order: Sequence[str], partitions: int = FIT_PARTITIONS) -> DataFrame:
    """``df`` in ``partitions`` parts that depend only on its rows: dealt by a hash of ``order``, then sorted by it."""
    return df.repartition(partitions, F.xxhash64(*order)).sortWithinPartitions(*order)


def fit_input(prepared: DataFrame, label: str, *more: str) -> DataFrame:
    """The columns that a fit reads, checkpointed and cached; release it after the fit.

    A fit of trees is thousands of short tasks, and each carries the history of its input. The checkpoint leaves none.
    """
    ensure_checkpoint_dir(prepared.sparkSession)
    return prepared.select(FEATURES, label, *more).checkpoint().persist()


def fit_together(*fits: Callable[[], PipelineModel]) -> list[PipelineModel]:
    """Run independent fits at the same time; returns their models in order.

    Trees grow in many short jobs, and a fit alone leaves cores idle between and at the end of them.
    """
    in_thread = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(fits)) as pool:
        started = [pool.submit(in_thread(fit)) for fit in fits]
        return [fit.result() for fit in started]


def without_summary(fitted: JavaModel) -> JavaModel:
    """Drop the training summary of a fitted classifier, which goes to every task with the model.

    It holds the session, which can't be sent once metrics of any query have been observed in it.
    """
    fitted._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return fitted


def _flag_sql(flags: Sequence[str], null_code: int | None = None) -> str:
    casts = []
    for f in flags:
        expr = f"CAST({f} AS INT)"
        if null_code is not None:
            expr = f"coalesce({expr}, {null_code})"
        casts.append(f"{expr} AS {f}__code")
    return ", ".join(casts)


def stockout_encoder(train: DataFrame) -> list[Transformer]:
    """Fitted coding stages: category codes from ``train`` (null or unseen get their own code), flags 0/1."""
    indexer = StringIndexer(
        inputCol="category", outputCol="category_idx", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(train)
    flags = SQLTransformer(
        statement=f"SELECT *, CAST(category_idx AS DOUBLE) AS category_code, {_flag_sql(FLAG_INPUTS)} FROM __THIS__"
    )
    return [indexer, flags]


def _encoded_column(c: str) -> str:
    if c == "category_code":
        return "category_code"
    return f"{c}__code" if c in FLAG_INPUTS else c


def stockout_scaler(encoded_train: DataFrame) -> SQLTransformer:
    """Standardize the encoded inputs by the training mean and population deviation (0 when constant)."""
    cols = [_encoded_column(c) for c in MODEL_INPUTS]
    stats = standardization_stats(encoded_train, cols)
    parts = []
    for c in cols:
        m, s = stats[c]
        expr = "0.0" if s == 0 else f"(CAST({c} AS DOUBLE) - ({m!r})) / ({s!r})"
        parts.append(f"{expr} AS {c}__scaled")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _assembler(scaled: bool) -> VectorAssembler:
    cols = [_encoded_column(c) + ("__scaled" if scaled else "") for c in MODEL_INPUTS]
    return VectorAssembler(inputCols=cols, outputCol=FEATURES)


def fit_stockout_logistic(train: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Weighted logistic regression on standardized inputs, L2 strength 1 / n as in C = 1."""
    coding = stockout_encoder(train)
    encoded = PipelineModel(stages=coding).transform(train)
    scaler = stockout_scaler(encoded)
    n = train.count()
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol=WEIGHT,
        maxIter=max_iter,
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        family="binomial",
    )
    prep = PipelineModel(stages=[*coding, scaler, _assembler(scaled=True)])
    rows = fit_input(prep.transform(train), LABEL, WEIGHT)
    fitted = without_summary(lr.fit(rows))
    rows.unpersist()
    return PipelineModel(stages=[*coding, scaler, _assembler(scaled=True), fitted])


def fit_stockout_forest(train: DataFrame, trees: int = 100, depth: int = 10, seed: int = 42) -> PipelineModel:
    """Weighted random forest on unscaled inputs (√p features per split)."""
    coding = stockout_encoder(train)
    rf = RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol=WEIGHT,
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        # Each row keeps its place in every tree, instead of walking down all trees again for each level.
        cacheNodeIds=True,
        checkpointInterval=-1,
    )
    prep = PipelineModel(stages=[*coding, _assembler(scaled=False)])
    rows = fit_input(prep.transform(train), LABEL, WEIGHT)
    fitted = without_summary(rf.fit(rows))
    rows.unpersist()
    return PipelineModel(stages=[*coding, _assembler(scaled=False), fitted])


def fit_stockout_boosted(
    train: DataFrame, rounds: int = 200, depth: int = 6, rate: float = 0.1, seed: int = 42
) -> PipelineModel:
    """Weighted gradient-boosted trees on unscaled inputs."""
    coding = stockout_encoder(train)
    gbt = GBTClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol=WEIGHT,
        maxIter=rounds,
        maxDepth=depth,
        stepSize=rate,
        seed=seed,
        checkpointInterval=10,
    )
    prep = PipelineModel(stages=[*coding, _assembler(scaled=False)])
    rows = fit_input(prep.transform(train), LABEL, WEIGHT)
    fitted = gbt.fit(rows)
    rows.unpersist()
    return PipelineModel(stages=[*coding, _assembler(scaled=False), fitted])


def positive_probability(scored: DataFrame, out: str = "risk_score") -> DataFrame:
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1))


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str], out: str = "risk_score") -> DataFrame:
    """Positive-class probability of every row, with the ``keep`` columns."""
    return positive_probability(model.transform(df), out).select(*keep, out)


def classification_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Confusion counts, accuracy, and positive-class precision, recall and F1 (3 places, 0 when undefined)."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return counts.select(
        "rows",
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("rows").cast("double")).alias("accuracy"),
        round_half_away(precision, 3).alias("precision"),
        round_half_away(recall, 3).alias("recall"),
        round_half_away(f1, 3).alias("f1"),
    )


def roc_auc_value(scored: DataFrame, label: str = LABEL, score_col: str = "risk_score") -> float | None:
    """Exact ROC AUC with tied scores counting half (null when a class is empty).

    ``BinaryClassificationEvaluator`` with ``numBins=0`` builds the curve at
    every distinct score with a distributed sort, which is the tie-aware
    rank statistic.
    """
    data = scored.select(F.col(score_col).cast("double").alias("s"), F.col(label).cast("double").alias("y")).filter(
        F.col("s").isNotNull()
    )
    counts = data.agg(F.count_if(F.col("y") == 1).alias("p"), F.count_if(F.col("y") == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(data))


def roc_auc(scored: DataFrame, label: str = LABEL, score_col: str = "risk_score") -> DataFrame:
    spark = scored.sparkSession
    data = scored.filter(F.col(score_col).isNotNull())
    counts = data.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    auc = roc_auc_value(data, label, score_col)
    return spark.createDataFrame(
        [(int(counts["p"]), int(counts["n"]), auc)], "positives long, negatives long, auc double"
    )


def model_report_row(
    spark: SparkSession,
    model_name: str,
    scored: DataFrame,
    train_rows: int,
    dropped_rows: int,
    auc: float | None,
) -> DataFrame:
    m = classification_metrics(scored)
    return m.select(
        F.lit(model_name).alias("model"),
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        F.lit(dropped_rows).cast("long").alias("dropped_rows"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.lit(auc).cast("double").alias("roc_auc"),
    )


def feature_importance(model: PipelineModel, names: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Named importances of a tree ensemble (the last pipeline stage), largest first."""
    spark = SparkSession.getActiveSession()
    values = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(names, values), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(
        [(n, float(v), i + 1) for i, (n, v) in enumerate(rows)], "feature string, importance double, rank int"
    )


# demand ---------------------------------------------------------------------
def demand_encoder(train: DataFrame) -> list[Transformer]:
    """Alphabetical codes for region, traffic tier and category from ``train``; flags 0/1 (null −1)."""
    indexers = Pipeline(
        stages=[
            StringIndexer(inputCol=c, outputCol=f"{c}__index", stringOrderType="alphabetAsc", handleInvalid="keep")
            for c in FORECAST_CATEGORICALS
        ]
    ).fit(train)
    # The cast drops the list of categories, so trees split on the code as a number, however many there are.
    codes = ", ".join(f"CAST({c}__index AS DOUBLE) AS {c}__code" for c in FORECAST_CATEGORICALS)
    flags = SQLTransformer(statement=f"SELECT *, {codes}, {_flag_sql(FORECAST_FLAGS, null_code=-1)} FROM __THIS__")
    return [*indexers.stages, flags]


def _demand_assembler() -> VectorAssembler:
    cols = []
    for c in FORECAST_INPUTS:
        cols.append(f"{c}__code" if c in FORECAST_CATEGORICALS or c in FORECAST_FLAGS else c)
    return VectorAssembler(inputCols=cols, outputCol=FEATURES)


def fit_demand_gbt(
    train: DataFrame,
    rounds: int = 200,
    depth: int = 8,
    rate: float = 0.1,
    seed: int = 42,
    max_bins: int = 32,
) -> PipelineModel:
    """One global squared-error boosted regressor of daily units."""
    coding = demand_encoder(train)
    gbt = GBTRegressor(
        featuresCol=FEATURES,
        labelCol="daily_units_sold",
        maxIter=rounds,
        maxDepth=depth,
        stepSize=rate,
        seed=seed,
        lossType="squared",
        maxBins=max_bins,
        checkpointInterval=10,
    )
    prep = PipelineModel(stages=[*coding, _demand_assembler()])
    rows = fit_input(prep.transform(train), "daily_units_sold")
    fitted = gbt.fit(rows)
    rows.unpersist()
    return PipelineModel(stages=[*coding, _demand_assembler(), fitted])


def forecast_errors(df: DataFrame, actual: str, prediction: str) -> DataFrame:
    """MAE on raw values; MAPE × 100 after raising actual and prediction to at least 1."""
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    rows = df.filter(a.isNotNull() & p.isNotNull())
    af, pf = F.greatest(a, F.lit(1.0)), F.greatest(p, F.lit(1.0))
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(a - p)).alias("mae"),
        (F.lit(100.0) * F.avg(F.abs(af - pf) / af)).alias("mape"),
    )
