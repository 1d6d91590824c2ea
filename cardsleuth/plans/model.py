"""Model stage: features, exact stratified split, balanced weights, forest, evaluation.

``fit_fraud_model`` runs the stage once over a reloaded clean table; the query functions share
one fit per data folder and forest settings within a process.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth import __version__
from cardsleuth.operators import cleaning, metrics, model, sampling
from cardsleuth.operators import forest as forests
from cardsleuth.plans.etl import normalize_text, reloaded_clean
from cardsleuth.schema import LABEL_COLUMN, MODEL_CATEGORICAL, MODEL_NUMERIC
from cardsleuth.session import stored_table, work_dir
from cardsleuth.sources import landed, store, versions

MONTHS_AT_ONCE = 2  # each holds the trees that it grows in the driver's memory


@dataclass
class FraudModel:
    rows: DataFrame  # model_features plus is_test, materialised
    encoder: model.FeatureEncoder
    weights: dict[int, float]
    forest: forests.Forest

    def scores(self, condition: str = "true") -> DataFrame:
        """Scores of the rows that meet ``condition``, in one pass over them."""
        return model.predict(self.forest, self.encoder, self.rows.where(condition), keep=("Transaction_ID", "is_test", LABEL_COLUMN))

    def test_predictions(self) -> DataFrame:
        return self.scores("is_test").select("Transaction_ID", LABEL_COLUMN, "probability", "prediction")

    def importances(self) -> DataFrame:
        return model.slot_importances(self.forest, self.encoder)


def split_rows(clean: DataFrame, seed: int = 42) -> DataFrame:
    rows = model.model_features(clean)
    return sampling.stratified_split(rows, hash_cols=["Transaction_ID", *MODEL_CATEGORICAL, *MODEL_NUMERIC, LABEL_COLUMN], seed=seed)


def fit_fraud_model(clean: DataFrame, params: model.ForestParams | None = None) -> FraudModel:
    """Split, encode (training rows only), weight and fit the forest over a reloaded clean table."""
    params = params or model.ForestParams()
    rows = stored_table(split_rows(clean, params.seed))
    return FraudModel(rows, *fit_forest(rows.where(~F.col("is_test")), params))


def fit_forest(train: DataFrame, params: model.ForestParams) -> tuple[model.FeatureEncoder, dict[int, float], forests.Forest]:
    """Encoder and class weights of all training rows, and the forest; only the rows it is grown on are encoded."""
    encoder = model.FeatureEncoder.fit(train)
    weights = {r[LABEL_COLUMN]: r["weight"] for r in sampling.class_weights(train).collect()}
    drawn = model.training_draw(train, weights, params)
    return encoder, weights, model.train_forest(model.one_hot_features(drawn, encoder), weights, params)


def evaluation(fitted: FraudModel) -> dict[str, DataFrame]:
    """Hold-out ROC area, confusion matrix, class report and importances of a fitted model."""
    preds = stored_table(fitted.test_predictions())
    confusion = metrics.confusion_matrix(
        preds.select(F.col(LABEL_COLUMN).alias("actual"), F.col("prediction").alias("predicted"))
    )
    imp = fitted.importances()
    return {
        "roc_auc": metrics.roc_auc(preds, "probability"),
        "confusion_matrix": confusion,
        "classification_report": metrics.classification_report(confusion),
        "top_feature_importances": top_importances(imp),
        "grouped_feature_importances": grouped_importances(imp),
    }


def monthly_backtest(rows: DataFrame, params: model.ForestParams) -> DataFrame:
    """Judge a forest on every ``month`` of model rows but the first, fitted on all months before it.

    ``auc`` is null when the training or the tested rows lack a class. Growing trees takes many short steps that
    leave cores idle, so ``MONTHS_AT_ONCE`` months are worked on side by side.
    """
    rows = stored_table(rows.withColumn("is_test", F.lit(False)))
    label = F.col(LABEL_COLUMN)
    sizes = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.count_if(label == 1).alias("frauds")).orderBy("month").collect()

    def area(month) -> float:
        encoder, _, forest = fit_forest(rows.where(F.col("month") < F.lit(month)), params)
        scored = stored_table(model.predict(forest, encoder, rows.where(F.col("month") == F.lit(month)), (LABEL_COLUMN,)))
        return metrics.roc_auc(scored, "probability").first()["auc"]

    tested, areas, n_train, frauds_before = [], {}, 0, 0
    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        for month, n, frauds in sizes:
            if n_train:
                tested.append((month, n_train, n, frauds))
                if 0 < frauds < n and 0 < frauds_before < n_train:
                    areas[month] = pool.submit(inheritable_thread_target(rows.sparkSession)(area), month)
            n_train, frauds_before = n_train + n, frauds_before + frauds
        tested = [(*row, areas[row[0]].result() if row[0] in areas else None) for row in tested]
    return rows.sparkSession.createDataFrame(tested, "month date, n_train long, n_test long, frauds long, auc double")


def write_evaluation(evaluated: dict[str, DataFrame], out_dir: str) -> None:
    """Store every table of an evaluation under its name and make them the current report of ``out_dir``."""
    run = versions.new_run(out_dir)
    for name, df in evaluated.items():
        store.write_table(df.coalesce(1), f"{run}/{name}")
    spark = next(iter(evaluated.values())).sparkSession
    versions.publish_tables(spark, out_dir, {name: f"{run}/{name}" for name in evaluated})


def read_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The metrics of the current report."""
    return metric_table({name: versions.read_current(spark, out_dir, name) for name in ("roc_auc", "classification_report")})


def top_importances(imp: DataFrame, n: int = 20) -> DataFrame:
    return imp.select("feature", "importance").orderBy(F.desc("importance"), F.asc("feature")).limit(n)


def grouped_importances(imp: DataFrame) -> DataFrame:
    return imp.groupBy("source_column").agg(F.sum("importance").alias("importance")).orderBy(F.desc("importance"), F.asc("source_column"))


def metric_table(evaluated: dict[str, DataFrame]) -> DataFrame:
    """One row per metric: roc_auc, accuracy, precision/recall/f1 of classes 0 and 1."""
    auc = evaluated["roc_auc"].select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    report = evaluated["classification_report"]
    acc = report.where(F.col("row_name") == "accuracy").select(F.lit("accuracy").alias("metric"), F.col("f1").alias("value"))
    per_class = report.where(F.col("row_name").isin("0", "1")).select(
        F.explode(F.array(
            F.struct(F.concat(F.lit("precision_"), F.col("row_name")).alias("metric"), F.col("precision").alias("value")),
            F.struct(F.concat(F.lit("recall_"), F.col("row_name")).alias("metric"), F.col("recall").alias("value")),
            F.struct(F.concat(F.lit("f1_"), F.col("row_name")).alias("metric"), F.col("f1").alias("value")),
        )).alias("m")
    ).select("m.metric", "m.value")
    return auc.unionByName(acc).unionByName(per_class)


def save_fraud_model(fitted: FraudModel, path: str) -> None:
    """Store rows, forest and encoder metadata; the metadata is written last and marks completion."""
    spark = fitted.rows.sparkSession
    store.write_table(fitted.rows, f"{path}/rows")
    store.write_table(fitted.forest.nodes, f"{path}/nodes")
    store.write_table(fitted.encoder.slots, f"{path}/slots")
    meta = {
        "sizes": fitted.encoder.sizes,
        "medians": fitted.encoder.medians,
        "weights": {str(k): v for k, v in fitted.weights.items()},
        "importances": fitted.forest.importances.tolist(),
    }
    store.write_table(spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1), f"{path}/meta", fmt="text")


def load_fraud_model(spark: SparkSession, path: str) -> FraudModel | None:
    """A model stored by ``save_fraud_model``, or None when no complete one is stored."""
    if not store.path_exists(spark, f"{path}/meta/_SUCCESS"):
        return None
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    encoder = model.FeatureEncoder(spark.read.parquet(f"{path}/slots"), meta["sizes"], meta["medians"])
    forest = forests.Forest(spark.read.parquet(f"{path}/nodes"), np.array(meta["importances"]))
    weights = {int(k): v for k, v in meta["weights"].items()}
    return FraudModel(spark.read.parquet(f"{path}/rows"), encoder, weights, forest)


# Query functions over the landed tables ------------------------------------------------------

_FITTED: dict[tuple, FraudModel] = {}


def fitted_model(spark: SparkSession, data_dir: str, params: model.ForestParams | None = None) -> FraudModel:
    """Fit once per data folder and settings; later calls (also from other processes) reuse it.

    The fitted model is stored under the shared folder, keyed by the settings, the library's version and the
    input's size and modification time.
    """
    params = params or model.ForestParams()
    settings = "-".join(f"{v}" for v in (__version__, *vars(params).values()))
    key = (spark.sparkContext.applicationId, data_dir, settings, landed.table_version(spark, landed.table_path(data_dir, "card_txn")))
    if key in _FITTED:
        return _FITTED[key]
    path = work_dir(spark, "fraud_model", data_dir, settings, key[-1])
    fitted = load_fraud_model(spark, path)
    if fitted is None:
        save_fraud_model(fit_fraud_model(_clean(spark, data_dir), params), path)
        fitted = load_fraud_model(spark, path)
    _FITTED[key] = fitted
    return fitted


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloaded clean rows, checkpointed once: the split counts classes and buckets before
    it assigns rows, so its input is read several times."""
    return stored_table(reloaded_clean(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_features(reloaded_clean(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(_clean(spark, data_dir)).select("Transaction_ID", LABEL_COLUMN, "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(_clean(spark, data_dir))
    return sampling.class_weights(rows.where(~F.col("is_test")))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_table(split_rows(_clean(spark, data_dir)))
    encoder = model.FeatureEncoder.fit(rows.where(~F.col("is_test")))
    return model.one_hot_features(rows, encoder).withColumn("features", vector_to_array("features"))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the fitted forest: one row per tree (nodes, depth, weight)."""
    forest = fitted_model(spark, data_dir).forest
    rows = [(i, nodes, depth, 1.0) for i, (nodes, depth) in enumerate(forest.tree_sizes())]
    return spark.createDataFrame(rows, "tree int, num_nodes int, depth int, weight double")


def predict_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_model(spark, data_dir).test_predictions()


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_model(spark, data_dir).scores().select("Transaction_ID", "is_test", "probability", "prediction")


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the fraud probability of every scored transaction.

    ``base`` is the share of fraud that the trees start from; with all contributions it adds up to the
    probability. ``main_reason`` is the feature that raised it most, null if none did.
    """
    fitted = fitted_model(spark, data_dir)
    arrays = fitted.forest.arrays()
    scored = forests.score(fitted.forest, fitted.encoder, fitted.rows, ("Transaction_ID",), reasons=True)
    most = F.array_max("contributions")
    names = F.array(*(F.lit(c) for c in forests.COLUMNS))
    return scored.select(
        "Transaction_ID", "probability", F.lit(float(arrays["share"][arrays["roots"]].mean())).alias("base"), "contributions",
        F.when(most > 0, F.get(names, (F.array_position("contributions", most) - 1).cast("int"))).alias("main_reason"),
    )


def _risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = reloaded_clean(spark, data_dir)
    return clean.where(F.col(LABEL_COLUMN).isin(0, 1) & F.col("Risk_Score").isNotNull())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of Risk_Score against the label over the reloaded clean rows."""
    return metrics.roc_auc(_risk_rows(spark, data_dir), "Risk_Score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _risk_rows(spark, data_dir)
    return metrics.confusion_matrix(
        rows.select(F.col(LABEL_COLUMN).alias("actual"), (F.col("Risk_Score") >= 0.5).cast("int").alias("predicted"))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(confusion_matrix(spark, data_dir))


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_importances(fitted_model(spark, data_dir).importances())


def grouped_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped_importances(fitted_model(spark, data_dir).importances())


def fraud_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics; the confusion matrix, class report and importances last beside them (``model_report``)."""
    out = work_dir(spark, "fraud_model_run", data_dir)
    write_evaluation(evaluation(fitted_model(spark, data_dir)), out)
    return read_metrics(spark, out)


def model_report(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the last ``fraud_model_run`` over the data folder, such as ``confusion_matrix``."""
    return versions.read_current(spark, work_dir(spark, "fraud_model_run", data_dir), table)


def fraud_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality month by month, each judged by a forest of 50 trees grown on the months before."""
    clean = store.reload_clean(cleaning.add_features(normalize_text(spark, data_dir)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("Timestamp") / 86_400).cast("int"))
    rows = model.model_features(clean.withColumn("month", F.trunc(day, "month").cast("date")), "month")
    return monthly_backtest(rows, model.ForestParams(num_trees=50))
