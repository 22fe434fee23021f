"""Stockout-risk jobs: training set, split, models, metrics, scoring and the backtest.

The training set is written as Parquet and read back before any model work,
which cuts the lineage of the label join; training and test sides are
persisted while models fit and released afterwards. Models and codings are
saved under the shared folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import backtest, drift, models, training
from aislewise.functions.columns import round_half_away
from aislewise.functions.windows import top_k
from aislewise.operators.alerts import latest_snapshot_order
from aislewise.plans.retail import Retail
from aislewise.plans.saved_models import fitted_on, save_for, saved_for
from aislewise.sources.raw import ensure_checkpoint_dir, new_work_dir
from aislewise.sources.storage import store_parquet

log = logging.getLogger(__name__)

#: The name under which the forest is saved for the raw tables that it was trained on.
FOREST = "stockout-forest"
KEEP = ("store_id", "sku_id", "snapshot_date", "units_on_hand")


def build_stockout_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label in-stock snapshots, store the set as Parquet (replacing it) and log the class balance."""
    r = Retail(spark, root)
    out = out or new_work_dir(spark, "stockout-training-set")
    store_parquet(training.stockout_training_set(r.feat_inventory_risk, r.fact_stockouts), out)
    stored = spark.read.parquet(out)
    for row in training.class_balance(stored).collect():
        log.info("label %s: %s rows (%.2f%%)", row[training.LABEL], row["rows"], row["share_pct"])
    return stored


def stockout_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The labelled snapshots as a lazy plan (no storage)."""
    r = Retail(spark, root)
    return training.stockout_training_set(r.feat_inventory_risk, r.fact_stockouts)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label of the labelled snapshots and each label's share."""
    return training.class_balance(stockout_training_set(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    split = training.chronological_split(stockout_training_set(spark, root))
    return training.split_summary(split, "snapshot_date")


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    return training.encode_features(stockout_training_set(spark, root))


def _split_encoded(spark: SparkSession, root: str) -> DataFrame:
    ts = stockout_training_set(spark, root)
    return training.chronological_split(training.encode_features(ts))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    split = training.drop_null_inputs(_split_encoded(spark, root))
    return training.standardize_features(split)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    split = _split_encoded(spark, root)
    train = training.drop_null_inputs(split.filter(F.col("side") == "train"))
    return training.class_weights(train)


def _rule_scored_test(spark: SparkSession, root: str) -> DataFrame:
    split = training.chronological_split(stockout_training_set(spark, root))
    return (
        split.filter((F.col("side") == "test") & F.col("units_on_hand").isNotNull())
        .withColumn("risk_score", F.lit(8.0) / (F.lit(8.0) + F.col("units_on_hand")))
        .withColumn("prediction", (F.col("risk_score") >= 0.5).cast("int"))
    )


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the rule score 8 / (8 + on hand) at 0.5 on the test side."""
    return models.classification_metrics(_rule_scored_test(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return models.roc_auc(_rule_scored_test(spark, root))


# model training -----------------------------------------------------------------
@dataclass
class StockoutSplit:
    train: DataFrame
    test: DataFrame
    train_rows: int
    dropped_rows: int

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def prepare_split(spark: SparkSession, training_set: DataFrame) -> StockoutSplit:
    """Drop rows with a null input, split chronologically, weight classes, persist both sides."""
    inputs = [c for c in training.CLASSIFIER_INPUTS if c != "category"]
    total = training_set.count()
    kept = training_set.dropna(subset=inputs)
    kept_rows = kept.count()
    split = training.chronological_split(kept)
    order = [*training.STOCKOUT_ORDER_LEAD, *training.STOCKOUT_ORDER_REST]
    weighted = training.with_class_weight(split.filter(F.col("side") == "train"), "balanced")
    tasks = models.fit_partitions(kept_rows)
    train = models.fit_layout(weighted, order, tasks).persist()
    test = models.fit_layout(split.filter(F.col("side") == "test"), order, tasks).persist()
    train_rows = train.count()
    return StockoutSplit(train, test, train_rows, total - kept_rows)


def evaluate(spark: SparkSession, name: str, model: PipelineModel, s: StockoutSplit) -> DataFrame:
    scored = models.positive_probability(model.transform(s.test)).cache()
    auc = models.roc_auc_value(scored)
    row = models.model_report_row(spark, name, scored, s.train_rows, s.dropped_rows, auc)
    row = spark.createDataFrame(row.collect(), row.schema)
    scored.unpersist()
    return row


def majority_row(spark: SparkSession, s: StockoutSplit) -> DataFrame:
    scored = s.test.withColumn("prediction", F.lit(0))
    return models.model_report_row(spark, "majority_baseline", scored, s.train_rows, s.dropped_rows, 0.5)


def save_model(model: PipelineModel, location: str) -> str:
    model.write().overwrite().save(location)
    return location


@dataclass
class Baselines:
    split: StockoutSplit
    forest: PipelineModel
    forest_location: str
    model_dir: str
    logistic: PipelineModel | None = None


def train_forest(spark: SparkSession, root: str, model_dir: str | None = None) -> Baselines:
    """Fit and save the forest alone, which is all that scoring needs."""
    ensure_checkpoint_dir(spark)
    model_dir = model_dir or new_work_dir(spark, "stockout-models")
    s = prepare_split(spark, build_stockout_training_set(spark, root, f"{model_dir}/training_set"))
    rf = models.fit_stockout_forest(s.train)
    last = s.train.agg(F.max("snapshot_date")).first()[0]
    return Baselines(s, rf, save_for(spark, root, FOREST, rf, (last, s.train_rows)), model_dir)


def load_forest(spark: SparkSession, root: str) -> PipelineModel:
    """The forest that was saved for these raw tables, trained and saved first if there is none."""
    location = saved_for(spark, root, FOREST)
    if location is None:
        trained = train_forest(spark, root)
        trained.split.release()
        location = trained.forest_location
    return PipelineModel.load(location)


def retrain_stockout_model(spark: SparkSession, root: str, name: str = FOREST, horizon: int = 14) -> DataFrame:
    """Fit the forest on newer rows and let it replace the one saved as ``name`` if it ranks the latest snapshots better.

    Both are judged on four weeks of snapshots that end ``horizon`` days before the latest one, so that their labels are complete.
    The new forest learns from rows more than ``horizon`` days older than those, whose labels don't reach into them.
    """
    ensure_checkpoint_dir(spark)
    saved = saved_for(spark, root, name)
    if saved is None:
        raise FileNotFoundError(f"no model is saved as {name!r} for {root}")
    rows = build_stockout_training_set(spark, root).dropna(subset=list(training.CLASSIFIER_INPUTS))
    latest = F.lit(Retail(spark, root).stg_inventory_snapshots.agg(F.max("snapshot_date")).first()[0])
    first = F.date_sub(latest, horizon + 27)
    test = rows.where(F.col("snapshot_date").between(first, F.date_sub(latest, horizon))).persist()
    order = [*training.STOCKOUT_ORDER_LEAD, *training.STOCKOUT_ORDER_REST]
    older = rows.where(F.col("snapshot_date") < F.date_sub(first, horizon))
    tasks = models.fit_partitions(older.count())
    train = models.fit_layout(training.with_class_weight(older, "balanced"), order, tasks).persist()
    forest = models.fit_stockout_forest(train)
    fitted = {"saved": fitted_on(spark, saved), "retrained": train.agg(F.max("snapshot_date"), F.count(F.lit(1))).first()}
    auc = {
        kind: models.roc_auc_value(models.positive_probability(model.transform(test)))
        for kind, model in (("saved", PipelineModel.load(saved)), ("retrained", forest))
    }
    better = None not in auc.values() and auc["retrained"] > auc["saved"]
    if better:
        save_for(spark, root, name, forest, fitted["retrained"])
    counts = test.agg(F.count(F.lit(1)), F.count_if(F.col(training.LABEL) == 1)).first()
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        [(kind, *fitted[kind], *counts, auc[kind], (kind == "retrained") == better) for kind in auc],
        "model string, trained_to date, train_rows long, test_rows long, positives long, roc_auc double, in_use boolean",
    )


def train_baselines(spark: SparkSession, root: str, model_dir: str | None = None) -> Baselines:
    b = train_forest(spark, root, model_dir)
    b.logistic = models.fit_stockout_logistic(b.split.train)
    save_model(b.logistic, f"{b.model_dir}/logistic_regression")
    return b


def train_stockout_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Balanced logistic regression and random forest against always predicting no stockout."""
    b = train_baselines(spark, root)
    rows = [
        evaluate(spark, "logistic_regression", b.logistic, b.split),
        evaluate(spark, "random_forest", b.forest, b.split),
        majority_row(spark, b.split),
    ]
    for row in models.feature_importance(b.forest).collect():
        log.info("forest importance %s: %.4f", row["feature"], row["importance"])
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    out = spark.createDataFrame(out.collect(), out.schema)
    b.split.release()
    return out


def train_stockout_boosted(spark: SparkSession, root: str, rounds: int = 200) -> DataFrame:
    """Two boosted classifiers (ratio and balanced weights) compared with the two baselines."""
    b = train_baselines(spark, root)
    s = b.split
    rows = [evaluate(spark, "logistic_regression", b.logistic, s), evaluate(spark, "random_forest", b.forest, s)]
    weighted = [training.with_class_weight(s.train.drop("weight"), scheme) for scheme in ("ratio", "balanced")]
    boosted = models.fit_together(*(partial(models.fit_stockout_boosted, w, rounds=rounds) for w in weighted))
    for name, gbt in zip(("gbt_ratio", "gbt_balanced"), boosted, strict=True):
        save_model(gbt, f"{b.model_dir}/{name}")
        for row in models.feature_importance(gbt).collect():
            log.info("%s importance %s: %.4f", name, row["feature"], row["importance"])
        rows.append(evaluate(spark, name, gbt, s))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    out = spark.createDataFrame(out.collect(), out.schema)
    s.release()
    return out


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return models.feature_importance(load_forest(spark, root))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Reload both saved pipelines from storage and compare their test scores with the originals."""
    b = train_baselines(spark, root)
    rows = []
    saved = {"logistic_regression": f"{b.model_dir}/logistic_regression", "random_forest": b.forest_location}
    for name, model in (("logistic_regression", b.logistic), ("random_forest", b.forest)):
        reloaded = PipelineModel.load(saved[name])
        before = models.positive_probability(model.transform(b.split.test), "_p0")
        base_cols = [*b.split.test.columns, "_p0"]
        after = models.positive_probability(reloaded.transform(before.select(*base_cols)), "_p1")
        diff = after.agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.abs(F.col("_p0") - F.col("_p1"))), F.lit(0.0))
        ).first()
        rows.append((name, int(diff[0]), float(diff[1])))
    b.split.release()
    return spark.createDataFrame(rows, "model string, rows long, max_abs_diff double")


def score_stockout_risk(
    spark: SparkSession, root: str, model: PipelineModel | None = None, cutoff: str = backtest.CUTOFF
) -> DataFrame:
    """Forest probability for every in-stock snapshot from the cutoff on (rows with null inputs dropped).

    Without a ``model``, the forest saved for these raw tables is used.
    """
    model = model or load_forest(spark, root)
    inputs = [c for c in training.CLASSIFIER_INPUTS if c != "category"]
    rows = Retail(spark, root).feat_inventory_risk.filter(
        (F.col("is_stocked_out") == F.lit(False)) & (F.col("snapshot_date") >= F.lit(cutoff).cast("date"))
    ).dropna(subset=inputs)
    return models.score(model, rows, KEEP)


def score_watchlist(feat_inventory_risk: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Stockout risk of each store and item by its latest snapshot, if that shows it in stock.

    A row with a missing input stays on the list without a score.
    """
    latest = top_k(feat_inventory_risk, ["store_id", "sku_id"], latest_snapshot_order(), 1).where("not is_stocked_out")
    inputs = list(training.CLASSIFIER_INPUTS)
    shown = {f"own_{c}": F.col(c) for c in ("units_on_hand", "days_of_supply")}
    missing = F.exists(F.array(*(F.col(c).isNull() for c in inputs)), lambda m: m)
    # Stand-ins for missing inputs let all rows pass the model at once; the scores of such rows are dropped.
    numbers = [c for c in inputs if c != "category" and c not in training.FLAG_INPUTS]
    filled = latest.withColumns({"complete": ~missing, **shown}).fillna(0, numbers).fillna(False, list(training.FLAG_INPUTS))
    scored = models.score(model, filled, ["store_id", "sku_id", "snapshot_date", "complete", *shown])
    risk = F.when(F.col("complete"), F.col("risk_score"))
    return scored.select(
        "store_id",
        "sku_id",
        "snapshot_date",
        F.col("own_units_on_hand").alias("units_on_hand"),
        F.col("own_days_of_supply").alias("days_of_supply"),
        risk.alias("risk_score"),
        (risk >= threshold).alias("at_risk"),
    )


def stockout_watchlist(spark: SparkSession, root: str, forest: str, out: str) -> DataFrame:
    """Score the day's watchlist with the forest saved at ``forest`` and store it at ``out``, replacing the previous one."""
    store_parquet(score_watchlist(Retail(spark, root).feat_inventory_risk, PipelineModel.load(forest)), out)
    return spark.read.parquet(out)


def model_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the inputs of the stockout models have moved since the test period began."""
    return drift.input_drift(Retail(spark, root).feat_inventory_risk.where("not is_stocked_out"))


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics of always predicting no stockout, on the test rows that the classifiers get."""
    inputs = [c for c in training.CLASSIFIER_INPUTS if c != "category"]
    split = training.chronological_split(stockout_training_set(spark, root).dropna(subset=inputs))
    counts = split.where("side = 'test'").agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col(training.LABEL) == 1).alias("positives"))
    right = F.try_divide((F.col("test_rows") - F.col("positives")).cast("double"), F.col("test_rows").cast("double"))
    never = (F.lit(0.0).alias(m) for m in ("precision", "recall", "f1"))
    return counts.select("test_rows", "positives", round_half_away(right, 3).alias("accuracy"), *never)


def backtest_catchable(spark: SparkSession, root: str) -> DataFrame:
    """Catchable test-period episodes under the rule score 8 / (8 + on hand)."""
    r = Retail(spark, root)
    scores = backtest.rule_risk_score(r.feat_inventory_risk)
    return backtest.backtest_catchable(scores, r.fact_stockouts, r.dim_products, r.dim_suppliers)


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    return backtest.backtest_summary(backtest_catchable(spark, root))


def backtest_recapture(spark: SparkSession, root: str) -> DataFrame:
    return backtest.backtest_recapture(backtest_catchable(spark, root))


def backtest_annualized(spark: SparkSession, root: str) -> DataFrame:
    """Revenue a year that an early warning would recapture, at three success rates."""
    return backtest.backtest_annualized(backtest_catchable(spark, root))


def stockout_backtest(spark: SparkSession, root: str, saved_forest: str | None = None) -> DataFrame:
    """Score test-period snapshots with a forest and total what it would have caught.

    The forest is loaded from ``saved_forest``, or trained and saved first where that is not given.
    """
    b = train_forest(spark, root) if saved_forest is None else None
    r = Retail(spark, root)
    scores = score_stockout_risk(spark, root, model=b.forest if b else PipelineModel.load(saved_forest))
    catchable = backtest.backtest_catchable(scores, r.fact_stockouts, r.dim_products, r.dim_suppliers).persist()
    for row in backtest.backtest_recapture(catchable).collect():
        log.info(
            "recapture at %.0f%%: %.2f (%.2f%% of losses, %.2f a year)",
            100 * row["success_rate"],
            row["recaptured_revenue"],
            row["pct_of_total_loss"] or 0.0,
            row["annualized_revenue"],
        )
    summary = backtest.backtest_summary(catchable)
    out = spark.createDataFrame(summary.collect(), summary.schema)
    catchable.unpersist()
    if b:
        b.split.release()
    return out
