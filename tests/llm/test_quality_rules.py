import random
import re

import numpy as np

from cardsleuth.llm.common import table
from cardsleuth.llm.quality_rules import RULES, adaptive_limits, judge_texts, measure_texts, with_shares
from cardsleuth.session import stored_table


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark):
    rng = random.Random(4)
    # Texts made up for the test; \x1c and the no-break space belong to words.
    texts = ["", None, " ", "a", "a b c", "a b c a b c", "a a a a", "\na\n\na\n a", "x\x1cy\xa0z é🙂 #|<"]
    texts += ["".join(rng.choices(["a", "b", "c", " ", " ", " ", "\n", "\r", "#"], k=rng.randint(1, 200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, "s", 7) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure_texts(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    plain = lambda mark: " ".join(word() + mark for _ in range(80))
    rows = [(i, plain(""), "en", "news") for i in range(150)] + [(i, plain("#" * (1 + i % 2)), "en", "code") for i in range(150, 300)]
    rows += [(300, plain("###"), "en", "news"), (301, plain("###"), "en", "code"), (302, "too short", None, None), (303, None, "en", "news")]
    out = {r.doc_id: r for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(out[i].kept for i in range(300)) and len(out) == len(rows)
    assert not out[300].kept and not out[300].base_failed and out[301].kept
    assert out[302].base_failed and not out[302].kept and not out[303].kept
    assert judge_texts(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_limits_and_verdicts_follow_exact_quantiles(spark, data_root):
    docs = table(spark, f"{data_root}/sf0.01", "documents")
    shares = stored_table(with_shares(measure_texts(docs)))
    limits = {(r.lang, r.source): r for r in adaptive_limits(shares).collect()}
    rows = shares.toPandas()
    good = rows[~rows.base_failed]
    kept = {r.doc_id: r.kept for r in judge_texts(docs).collect()}
    expected = dict.fromkeys(rows.doc_id, False)
    for (lang, source), own in good.groupby(["lang", "source"]):
        base = own if len(own) >= 100 else good[good.lang == lang]
        within = np.ones(len(own), bool)
        for share, (normal, count, length, harmless) in RULES.items():
            # The ranks of a sketch are nearly right: its limit lies between those of slightly lower and higher ranks.
            floor = [harmless / base[length].quantile(q, interpolation=i) for q, i in ((0.48, "lower"), (0.52, "higher"))]
            low = base[share].quantile(0.25)
            tail = [2 * base[share].quantile(q, interpolation=i) - low for q, i in ((normal - 0.01, "lower"), (min(1, normal + 0.01), "higher"))]
            found = limits[lang, source][f"max_{share}"]
            assert max(floor[1], tail[0]) - 1e-9 <= found <= max(floor[0], tail[1]) + 1e-9, (lang, source, share)
            within &= ((own[share] <= found) | (own[count] <= harmless)).to_numpy()
        expected |= dict(zip(own.doc_id, within.tolist()))
    assert kept == expected
    for share in RULES:
        assert len({r[f"max_{share}"] for r in limits.values()}) >= 3
    assert 0 < sum(not kept[i] for i in good.doc_id) < 0.15 * len(good)
