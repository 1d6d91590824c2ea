import random

import pytest

from cardsleuth.llm import quality_classifier, toxicity

# Sentences made up for the test: four grades differ in how many words of a bad and a good list they hold.
COMMON = [f"word{i}" for i in range(300)]
GOOD, BAD = [f"fine{i}" for i in range(5)], [f"junk{i}" for i in range(5)]


def graded(rng, grade):
    marks = rng.choices(GOOD, k=grade) + rng.choices(BAD, k=3 - grade)
    words = rng.choices(COMMON, k=40) + marks
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(8)
    rows = [(i, graded(rng, i % 4), i % 4, 1) for i in range(1600)]
    odd = [(2000, None, None, 1), (2001, "", None, 1), (2002, "fine1 " * 40_000, None, 1), (5, rows[5][1], 1, 1)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, grade int, kept int")


def test_grades_of_unseen_texts(rated):
    model = quality_classifier.train(rated.drop("grade"), rated.select("doc_id", "grade").filter("doc_id < 1200"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    out = quality_classifier.grade_texts(rated, model, min_grade=2).collect()
    assert len(out) == rated.count()
    held = [r for r in out if 1200 <= r.doc_id < 1600]
    assert sum(abs(r.expected_grade - r.doc_id % 4) for r in held) / len(held) < 0.35
    assert sum(r.kept == (r.doc_id % 4 >= 2) for r in held) / len(held) > 0.9
    kept = quality_classifier.keep_graded(rated, model, min_grade=2)
    assert kept.schema == rated.schema and kept.count() == sum(r.kept for r in out)


def test_without_labels_or_rows(spark, rated):
    none = rated.select("doc_id", "grade").limit(0)
    model = quality_classifier.train(rated, none)
    assert quality_classifier.grade_texts(rated.limit(0), model).count() == 0
    chain = toxicity.train(rated, none.withColumnRenamed("grade", "insult"), ["insult"])
    assert {r.p_insult for r in toxicity.score_categories(rated, chain).collect()} == {0.5}


def test_later_categories_use_earlier_ones(spark):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        insult, threat = rng.random() < 0.3, rng.random() < 0.3
        words = rng.choices(COMMON, k=30) + ["silly"] * insult + ["beware"] * threat
        rows.append((i, " ".join(words), int(insult), int(threat), int(insult and threat)))
    docs = spark.createDataFrame(rows + [(9999, None, None, None, None)], "doc_id long, text string, insult int, threat int, severe int")
    categories = ["insult", "threat", "severe"]
    chain = toxicity.train(docs.drop(*categories), docs.filter("doc_id < 2000").drop("text"), categories)
    assert [len(earlier) for _, earlier in chain.links] == [0, 1, 2] and (chain.links[2][1] > 0).all()
    held = toxicity.score_categories(docs, chain).join(docs, "doc_id").filter("doc_id between 2000 and 2999").collect()
    for c in categories:
        assert sum((r[f"p_{c}"] > 0.5) == r[c] for r in held) / len(held) > 0.95
    left = toxicity.drop_category(docs, chain, "insult")
    assert left.schema == docs.schema and left.filter("insult = 1 and doc_id >= 2000").count() < 15
