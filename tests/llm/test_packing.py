import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsleuth.llm.common import tokenizer_file
from cardsleuth.llm.packing import WordTokens, pack, plan_runs


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokenizer_file("word_bpe_49k.json")


def test_words_give_the_ids_of_the_text(tokenizer_json):
    own, whole = WordTokens(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)
    rng = random.Random(2)
    letters = "abcinorst   ETH'.,\n\t\r\x0b\x1c\x85\xa0 　́0189éßñΣς漢🙂<|>"
    for text in ["", " ", "it's  It'S", *("".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(3000))]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == np.array(ids, "<u4").tobytes(), repr(text)


def test_few_sequences_for_any_histogram():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 2049, 50_000), rng.integers(1, 300, 20_000), [2048] * 7, [1] * 5000, [1500] * 9 + [500] * 9, [3], []):
        sizes, counts = np.unique(np.array(lengths, int), return_counts=True)
        runs, n = plan_runs(dict(zip(sizes.tolist(), counts.tolist())))
        least = -(-int(np.sum(lengths)) // 2048)
        assert least <= n <= 1.01 * least + 2
        assert runs["pieces"].sum() == len(lengths)


def test_every_piece_has_its_own_place(spark, tokenizer_json):
    # Texts made up for the test: empty, null, long, repeated.
    texts = ["", None, "word " * 5000, "a b c", "a b c", *("x " * (i * 7 % 900) for i in range(300))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "a b c", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    out = pack(docs, tokenizer_json).toPandas()
    assert set(out.doc_id) == set(range(len(texts)))
    for _, own in out.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 2048
    assert out.sequence_id.nunique() <= -(-out.length.sum() // 2048) + 1
    long = out[out.doc_id == 2].sort_values("piece")
    assert long.length.tolist() == [2048, 2048, 905] and long.start.tolist() == [0, 2048, 4096]
    assert set(out[out.doc_id < 2].ids_crc32) == {zlib.crc32(b"\0\0\0\0")}
    assert pack(docs.limit(0), tokenizer_json).count() == 0
