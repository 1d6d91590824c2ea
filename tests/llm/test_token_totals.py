from cardsleuth.llm.common import tokenizer_file
from cardsleuth.llm.token_totals import TokenTotals, count_tokens

CHANGES = "source string, language string, tokenizer_version string, old_tokens long, new_tokens long"


def rows(totals):
    return {(r.source, r.language, r.tokenizer_version): (r.documents, r.tokens) for r in totals.totals().collect()}


def test_signed_batches_count_once(spark, scratch_dir):
    totals = TokenTotals(spark, f"{scratch_dir}/totals")
    assert rows(totals) == {}
    changes = lambda *c: spark.createDataFrame(list(c), CHANGES)
    first = changes(("web", "en", "v1", None, 10), ("web", "en", "v1", None, 5), (None, "de", "v1", None, 0), ("book", None, "v1", None, 7))
    assert totals.commit("monday", first)
    assert not totals.commit("monday", first)  # sent twice
    assert totals.commit("tuesday", changes(("web", "en", "v1", 10, 12), ("web", "en", "v1", 5, None), ("book", None, "v1", 7, None), ("web", "en", "v2", None, 11)))
    expected = {("web", "en", "v1"): (1, 12), (None, "de", "v1"): (1, 0), ("web", "en", "v2"): (1, 11)}
    assert rows(totals) == expected
    assert totals.commit("empty", changes()) and rows(totals) == expected


def test_late_writer_of_the_same_batch_loses(spark, scratch_dir):
    totals = TokenTotals(spark, f"{scratch_dir}/totals")
    changes = spark.createDataFrame([("web", "en", "v1", None, 3)], CHANGES)
    assert totals.commit("a", changes)
    late = f"{scratch_dir}/late"
    changes.selectExpr("source", "language", "tokenizer_version", "1L documents", "new_tokens tokens").write.parquet(late)
    assert not totals._publish(late, "a")
    assert rows(totals) == {("web", "en", "v1"): (1, 3)}


def test_counted_documents(spark):
    docs = spark.createDataFrame([("web", "en", "hello world", 1), (None, None, None, 2), ("web", "en", "", 3)], "source string, lang string, text string, new_tokens int")
    out = count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), "v1")
    assert sorted(r.new_tokens for r in out.collect()) == [0, 0, 2]
