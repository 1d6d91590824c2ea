import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cardsleuth.operators import forest, metrics, model
from cardsleuth.schema import MODEL_CATEGORICAL, MODEL_NUMERIC


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_exact_with_ties(spark):
    rng = np.random.default_rng(1)
    scores = list(rng.integers(0, 30, 400).astype(float))
    labels = list(rng.integers(0, 2, 400))
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, Fraud_Label int")
    (row,) = metrics.roc_auc(df, "s").collect()
    assert abs(row["auc"] - brute_auc(scores, labels)) < 1e-12
    assert row["n_pos"] == sum(labels) and row["n_neg"] == 400 - sum(labels)
    (empty,) = metrics.roc_auc(df.where("Fraud_Label = 1"), "s").collect()
    assert empty["auc"] is None


def test_confusion_and_report(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 0)] * 5 + [(0, 1)] * 1
    df = spark.createDataFrame(rows, "actual int, predicted int")
    cm = {(r["actual"], r["predicted"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 5, (0, 1): 1, (1, 0): 1, (1, 1): 3}
    rep = {r["row_name"]: r for r in metrics.classification_report(metrics.confusion_matrix(df)).collect()}
    assert abs(rep["1"]["precision"] - 0.75) < 1e-12 and abs(rep["1"]["recall"] - 0.75) < 1e-12
    assert abs(rep["accuracy"]["f1"] - 0.8) < 1e-12 and rep["accuracy"]["support"] == 10
    empty = spark.createDataFrame([(0, 0)], "actual int, predicted int")
    rep = {r["row_name"]: r for r in metrics.classification_report(metrics.confusion_matrix(empty)).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0


def model_rows(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        failed = float(rng.integers(0, 5))
        label = int(failed == 4 or rng.random() < 0.05)
        rows.append((f"t{i}", str(rng.choice(["online", "pos"])), "mobile", ["x", "y", None][int(rng.integers(0, 3))], "debit", "pin",
                     float(rng.random() * 100), 0.1, float(rng.integers(0, 24)), 0.0, 0.0, 0.0, failed, float(rng.integers(1, 99)),
                     None if i % 17 == 0 else float(rng.random() * 50), label))
    schema = ("Transaction_ID string, Transaction_Type string, Device_Type string, Location string, Card_Type string, "
              "Authentication_Method string, Transaction_Amount double, Amount_to_Balance_Ratio double, Hour double, "
              "Is_Weekend double, IP_Address_Flag double, Previous_Fraudulent_Activity double, Failed_Transaction_Count_7d double, "
              "Card_Age double, Transaction_Distance double, Fraud_Label int")
    return spark.createDataFrame(rows, schema)


def slots_of(enc):
    """(source column, value) of every text slot, in the order of the slots."""
    found = sorted((r.slot, r.source_column, r.value) for r in enc.slots.collect())
    assert [slot for slot, _, _ in found] == list(range(len(found)))
    return [(c, value) for _, c, value in found]


def test_encoder_vocabulary_and_unseen(spark):
    rows = model_rows(spark)
    train = rows.where(F.col("Location") != "y")
    enc = model.FeatureEncoder.fit(train.withColumn("is_test", F.lit(False)))
    assert [v for c, v in slots_of(enc) if c == "Location"] == ["x"]
    test = rows.where(F.col("Location").isNull() | (F.col("Location") == "y")).withColumn("is_test", F.lit(True))
    feats = [r["features"] for r in model.one_hot_features(test, enc).collect()]
    idx = slots_of(enc).index(("Location", "x"))
    assert all(f[idx] == 0.0 for f in feats)
    assert len({len(f) for f in feats}) == 1 and len(feats[0]) == len(slots_of(enc)) + len(MODEL_NUMERIC)
    med = enc.medians["Transaction_Distance"]
    vals = sorted(r["Transaction_Distance"] for r in train.collect() if r["Transaction_Distance"] is not None)
    assert abs(med - float(np.median(vals))) < 1e-12


def test_encoder_keeps_every_value_apart(spark):
    """Null, no text and unseen values differ, and a vocabulary may be larger than 100,000 values."""
    wide = spark.range(100_003).select(
        F.col("id").cast("string").alias("Transaction_ID"), F.lit(False).alias("is_test"),
        F.when(F.col("id") == 0, F.lit("")).when(F.col("id") > 1, F.col("id").cast("string")).alias("Location"),
        *(F.lit("a").alias(c) for c in MODEL_CATEGORICAL if c != "Location"),
        *((F.col("id") % 5).cast("double").alias(c) for c in MODEL_NUMERIC), (F.col("id") % 5 == 4).cast("int").alias("Fraud_Label"),
    )
    enc = model.FeatureEncoder.fit(wide)
    slots = slots_of(enc)
    locations = [v for c, v in slots if c == "Location"]
    assert len(locations) == 100_003 and locations[-1] is None and locations[:-1] == sorted(locations[:-1])
    few = wide.where("Transaction_ID in ('0', '1', '2', '77')").withColumn("Location", F.when(F.col("Location") == "77", "new").otherwise(F.col("Location")))
    got = {r.Transaction_ID: {slots[i][1] for i in r.features.indices if i < len(slots) and slots[i][0] == "Location"} for r in model.one_hot_features(few, enc).collect()}
    assert got == {"0": {""}, "1": {None}, "2": {"2"}, "77": set()}
    small = model.ForestParams(num_trees=2, trees_per_fit=2, max_depth=3, max_training_rows=200)
    grown = model.train_forest(model.one_hot_features(wide, enc), {0: 1.0, 1: 1.0}, small)
    assert len(grown.importances) == len(slots) + len(MODEL_NUMERIC)


def test_flat_forest_scores_like_spark(spark):
    """Same probabilities as the fitted Spark ML forest, and contributions that add up to them."""
    rows = model_rows(spark, 500, seed=5).withColumn("is_test", F.lit(False))
    enc = model.FeatureEncoder.fit(rows)
    encoded = model.one_hot_features(rows, enc).withColumn("label", F.col("Fraud_Label").cast("double"))
    fitted = [RandomForestClassifier(numTrees=5, maxDepth=7, seed=s).fit(encoded).copy() for s in (1, 2)]
    nodes = forest.node_table(fitted[0], spark, 0).unionByName(forest.node_table(fitted[1], spark, 5))
    flat = forest.Forest(nodes, np.zeros(1))
    assert flat.tree_sizes() == [(t.numNodes, t.depth) for part in fitted for t in part.trees]
    odd = rows.limit(3).withColumns({"Transaction_ID": F.concat(F.lit("new"), "Transaction_ID"), "Location": F.lit("unseen"), "Device_Type": F.lit(None).cast("string")})
    every = rows.unionByName(odd)
    got = {r.Transaction_ID: r for r in forest.score(flat, enc, every, ("Transaction_ID",), reasons=True).collect()}
    vectors = model.one_hot_features(every, enc)
    expected = [{r[0]: r[1] for r in part.transform(vectors).select("Transaction_ID", vector_to_array("probability")[1]).collect()} for part in fitted]
    shares = flat.arrays()["share"][flat.arrays()["roots"]]
    for tx, row in got.items():
        assert abs(row.probability - (expected[0][tx] + expected[1][tx]) / 2) < 1e-12
        assert abs(shares.mean() + sum(row.contributions) - row.probability) < 1e-9
    assert len(got) == 503 and any(abs(r.contributions[forest.COLUMNS.index("Failed_Transaction_Count_7d")]) > 0.1 for r in got.values())
    assert all(r.contributions[forest.COLUMNS.index("Amount_to_Balance_Ratio")] == 0 for r in got.values())  # constant, never split on


def test_only_drawn_rows_are_encoded(spark, monkeypatch):
    from cardsleuth.plans import model as plan

    train = spark.range(1000).select(
        F.col("id").cast("string").alias("Transaction_ID"), F.lit(False).alias("is_test"),
        *(F.concat(F.lit("v"), F.col("id") % 3).alias(c) for c in plan.MODEL_CATEGORICAL),
        *(F.col("id").cast("double").alias(c) for c in plan.MODEL_NUMERIC), (F.col("id") % 2).cast("int").alias("Fraud_Label"),
    )
    encoded, encode = [], plan.model.one_hot_features
    monkeypatch.setattr(plan.model, "one_hot_features", lambda rows, encoder: encoded.append(rows.count()) or encode(rows, encoder))
    _, weights, forest = plan.fit_forest(train, plan.model.ForestParams(num_trees=2, trees_per_fit=2, max_depth=3, max_training_rows=100))
    assert weights == {0: 1.0, 1: 1.0} and len(forest.tree_sizes()) == 2
    assert 50 < encoded[0] < 200
