"""New CSV export files beside the stored fraud model: scores, and drift from what it was built on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.operators import cleaning, model
from cardsleuth.operators.drift import value_drift
from cardsleuth.plans import etl
from cardsleuth.plans.model import FraudModel, fitted_model
from cardsleuth.schema import MODEL_CATEGORICAL, MODEL_NUMERIC
from cardsleuth.sources import store


def clean_exports(raw: DataFrame) -> DataFrame:
    """Clean rows of parsed export files as later stages read them; the file name stays as written."""
    accepted = cleaning.accepted_rows(cleaning.prepare(raw, etl.CSV_ORDER)).withColumn("_place", F.struct(*etl.CSV_ORDER))
    clean = store.reload_clean(cleaning.finish_clean(accepted))
    return clean.withColumns({c: F.col(f"_place.{c}") for c in etl.CSV_ORDER}).drop("_place")


def score_exports(fitted: FraudModel, clean: DataFrame) -> DataFrame:
    """Fraud probability and prediction of every clean export row, whatever its label."""
    keep = (*etl.CSV_ORDER, "Transaction_ID")
    features = clean.select(*keep, *model.feature_columns(clean))
    return model.predict(fitted.forest, fitted.encoder, features, keep)


def score_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the export files with the stored model, which is fitted only if there is none yet."""
    return score_exports(fitted_model(spark, data_dir), clean_exports(etl.read_transactions(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each model feature in the export files from the landed transactions."""
    base = model.model_features(etl.reloaded_clean(spark, data_dir))
    new = model.model_features(clean_exports(etl.read_transactions(spark, data_dir)))
    return value_drift(base, new, MODEL_CATEGORICAL, MODEL_NUMERIC)
