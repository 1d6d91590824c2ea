import hashlib
import random

import pytest
import tiktoken

from cardsleuth.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts, encoding_digests
from cardsleuth.llm.common import tokenizer_file

# Texts made up for the test, odd ones included.
TEXTS = ["", " ", "Hello world's  end\n\n", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "été — 漢字 🙂‍", "x" * 5000, "\t \r\n 12345 ###!!", None]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def test_same_ids_as_rank_merging(ranks):
    bpe = ByteBpe(ranks)
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(1)
    letters = "abcdeinorst   ETH'.,\n\t\r\x0b\x1c\x85\xa0\u2009\u30000189éßñ漢🙂"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(5000)]
    made += ["".join(rng.choices("ab", k=300)), "the" * 400, "ingtionanding" * 50]
    for text in [t for t in TEXTS if t] + made:
        assert bpe.encode(text) == known.encode_ordinary(text), text[:80]
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_tables_round_trip(spark, ranks):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(1, " ")], "doc_id long, text string")
    back = decode_ids(encode_texts(docs, ranks), ranks)
    assert sorted((r.doc_id, bytes(r.data)) for r in back.collect()) == sorted((i, (t or "").encode()) for i, t in list(enumerate(TEXTS)) + [(1, " ")])
    digests = {r.doc_id: r for r in encoding_digests(docs, ranks).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert digests[7].n_tokens == 0 and digests[7].ids_sha256 == digests[7].decoded_sha256 == nothing
    assert digests[2].decoded_sha256 == hashlib.sha256(TEXTS[2].encode()).hexdigest()
    assert encoding_digests(docs.limit(0), ranks).count() == 0
