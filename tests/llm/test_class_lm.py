import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from cardsleuth.llm.class_lm import exchange_classes, score_texts

HELD_OUT = "crc32(cast(doc_id as string)) % 7 = 2"


def test_exchange_finds_the_classes():
    rng = np.random.default_rng(10)
    truth = np.arange(24) % 4
    pairs = rng.poisson(np.where((truth[:, None] + 1) % 4 == truth[None, :], 40, 2)).astype(float)
    own = exchange_classes(pairs, classes=4)
    assert len({(a, b) for a, b in zip(truth.tolist(), own.tolist())}) == 4


def test_scores(spark):
    rng = random.Random(12)
    # Two languages made up for the test, each with its own frequent and rare words.
    words = {k: [f"{k}{i}" for i in range(2000)] for k in "xy"}
    weights = [1 / (i + 1) for i in range(2000)]
    texts = [" ".join(rng.choices(words[rng.choice("xy")], weights, k=rng.randint(5, 80))) for _ in range(1500)]
    texts += ["", None, "X0 x1\tX0\x0b", "never seen", "é\xa0É x0"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    out = {r.doc_id: r for r in score_texts(docs, HELD_OUT).collect()}
    assert len(out) == len(texts)
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in out}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    for i, r in out.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    test = [r for i, r in out.items() if held[i]]
    gain = sum(r.score - r.base_score for r in test) / sum(r.n_tokens for r in test)
    assert gain > 0.15  # knowing the language nearly halves the choice of each next word


def test_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    out = score_texts(docs, "true").collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in out} == {(3, 0, 0), (1, 0, 0)} and all(np.isfinite(r.score) for r in out)
    assert score_texts(docs.limit(0), "false").count() == 0
