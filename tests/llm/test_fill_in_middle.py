import random
import re

from cardsleuth.llm import fill_in_middle as fim

# Texts made up for the test, odd ones included.
TEXTS = ["", None, "one line", "\n", "\n\n\n", "é\n漢字\n🙂 end", "a\nb\n", "has <S> inside\n", "x" * 20_000 + "\n" + "é" * 9000 + "\nend", "<\n<P\nM>\n" * 9]


def test_cuts_equal_a_plain_split():
    rng = random.Random(3)
    texts = [t for t in TEXTS if t] + ["".join(rng.choices("ab é🙂\n", k=rng.randint(1, 400))) for _ in range(300)]
    for text in texts:
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        for block in (1, 3, 64, 4096):
            index = fim.LineIndex(text.encode(), block)
            assert (index.n_lines, index.n_chars) == (len(lines), len(text))
            for k in {0, 1, len(lines) // 2, len(lines) - 1, len(lines)}:
                head = "".join(lines[:k])
                assert index.cut(k) == (len(head.encode()), len(head)), (text[:40], block, k)


def test_texts_come_back_exactly(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 20)] + [(None, "no\nid", 1), (3, "\n", 1)], "doc_id long, text string, n long")
    for percent in (100, 40):
        made = fim.fill_in_middle(docs, fim_percent=percent)
        rows = made.withColumn("back", fim.restored(made["output"], made["form"])).collect()
        key = lambda r: (r[0] is None, r[0] or 0, r[1])
        assert sorted(((r.doc_id, r.back) for r in rows), key=key) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=key)
    cut = [r for r in rows if r.form != "plain"]
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and 0 < len(cut) < len(rows) / 2
    assert all(r.output.startswith("<P>" if r.form == "psm" else "<S>") for r in cut)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_one_known_text():
    # sha256("7:4") starts with the four draws below.
    one, two, _, order = fim.draws(4)
    lines = ["a\n", "b\n", "c\n", "d"]
    low, high = sorted((one % 5, two % 5))
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    assert fim.transform(b"a\nb\nc\nd", 4) == (4, "spm" if order % 100 < 50 else "psm", len(prefix), len(middle), output.encode())
