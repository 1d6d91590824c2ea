"""Versions in force, users' histories and drift, against expected values and brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cardsleuth.operators import cleaning
from cardsleuth.operators.drift import value_drift
from cardsleuth.operators.history import user_history, version_history
from cardsleuth.operators.model import ForestParams, model_features
from cardsleuth.plans import etl, exports, model
from tests.helpers import landed


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour)


def test_only_versions_that_were_in_force_are_kept(spark):
    late = {"Transaction_ID": "A", "Timestamp": "2024-01-01 09:00:00", "received_at": _at(2)}
    rows = [
        {"Transaction_ID": "A", "received_at": _at(1)},
        late,  # loses to the version before it
        {"Transaction_ID": "A", "Timestamp": "2024-01-01 11:00:00", "received_at": _at(3), "source_line": 50},
        {"Transaction_ID": "A", "Timestamp": "2024-01-01 11:00:00", "received_at": _at(3), "source_line": 50},
        {"Transaction_ID": "A", "Timestamp": "2024-01-01 10:30:00", "received_at": _at(3)},
        {"Transaction_ID": "a", "received_at": _at(4)},
        {"Transaction_ID": None},
    ]
    out = version_history(cleaning.parse_timestamps(landed(spark, rows))).orderBy("received_at").collect()
    assert [(r.Transaction_ID, r.received_at, r.superseded_at) for r in out] == [
        ("A", _at(1), _at(3)), ("A", _at(3), None), ("a", _at(4), None)
    ]


def test_versions_still_in_force_are_the_latest_ones(spark, small_dir):
    parsed = etl.parse_timestamps(spark, small_dir)
    current = version_history(parsed).where("superseded_at is null").drop("superseded_at")
    latest = cleaning.dedup_latest(parsed).where("Transaction_ID is not null")
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()


def test_user_history_example(spark):
    rows = [("u", _at(1, 9), 10.0), ("u", _at(1, 12), 20.0), ("u", _at(8, 9), 60.0)]
    df = spark.createDataFrame(rows, "User_ID string, Timestamp timestamp, Transaction_Amount double")
    out = user_history(df).orderBy("Timestamp").collect()
    assert [(r.daily_count, r.avg_amount_7d) for r in out] == [(1, None), (2, 10.0), (1, 15.0)]


def test_user_history_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["", "a", "b"]), _at(1) + dt.timedelta(hours=rng.randrange(24 * 25)), float(rng.randrange(1, 999))) for i in range(900)]
    df = spark.createDataFrame(rows, "id int, User_ID string, Timestamp timestamp, Transaction_Amount double")
    got = {r.id: (r.daily_count, r.avg_amount_7d) for r in user_history(df).collect()}
    assert len(got) == len(rows)
    for i, user, at, _ in rows:
        own = [(t, x) for _, u, t, x in rows if u == user]
        week = [x for t, x in own if at - dt.timedelta(days=7) <= t < at]
        count, mean = got[i]
        assert count == sum(t.date() == at.date() and t <= at for t, _ in own)
        assert mean is None if not week else abs(mean - sum(week) / len(week)) < 1e-9


def test_drift_examples(spark):
    schema = "t string, n double, none double"
    base = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None), ("b", 3.0, None), ("b", 4.0, None)], schema)
    new = spark.createDataFrame([("a", 3.0, 1.0), ("b", 4.0, None), ("b", 5.0, None), ("b", 6.0, None), (None, None, None)], schema)
    out = {r.feature: tuple(r)[1:] for r in value_drift(base, new, ["t"], ["n", "none"]).collect()}
    assert {c: round(r[2], 9) for c, r in out.items() if r[2] is not None} == {"t": 0.25, "n": 0.5}
    assert [round(x, 9) for x in (*out["t"][:2], *out["none"][:2])] == [0, 0.2, 1, 0.8] and out["none"][2] is None
    empty = {r.feature: tuple(r)[1:] for r in value_drift(base, new.where(F.lit(False)), ["t"], ["n"]).collect()}
    assert empty == {"t": (0.0, None, None), "n": (0.0, None, None)}


def test_backtest_trains_on_the_months_before(spark, small_dir):
    clean = model.reloaded_clean(spark, small_dir).withColumn("month", F.expr("make_date(2024, 1 + pmod(hash(Transaction_ID), 3), 1)"))
    out = model.monthly_backtest(model_features(clean, "month"), ForestParams(num_trees=5, trees_per_fit=5, max_depth=5)).collect()
    assert [r.month.month for r in out] == [2, 3] and out[1].n_train == out[0].n_train + out[0].n_test
    assert all(0 < r.frauds < r.n_test and 0.5 < r.auc <= 1 for r in out)


def test_exports_are_scored_by_their_features_alone(spark, small_dir):
    fitted = model.fit_fraud_model(model.reloaded_clean(spark, small_dir), ForestParams(num_trees=5, trees_per_fit=5, max_depth=5))
    raw = etl.read_transactions(spark, small_dir)
    clean = exports.clean_exports(raw)
    scores = exports.score_exports(fitted, clean)
    found = {(r.file_name, r.line_no): r.probability for r in scores.collect()}
    assert len(found) == clean.count() > 0 and scores.columns == ["file_name", "line_no", "Transaction_ID", "probability", "prediction"]
    assert {name for name, _ in found} <= {r.file_name for r in raw.select("file_name").distinct().collect()}
    changed = exports.score_exports(fitted, clean.withColumns({"Fraud_Label": F.lit(None).cast("int"), "Risk_Score": F.lit(0.0)}))
    assert {(r.file_name, r.line_no): r.probability for r in changed.collect()} == found
