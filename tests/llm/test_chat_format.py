from cardsleuth.llm import chat_format as chat

EVENTS = "conv_id long, seq long, turn long, role string, kind string, text string"


def messages_of(spark, events):
    rows = chat.final_messages(spark.createDataFrame(events, EVENTS)).collect()
    return sorted(((r.conv_id, r.turn, r.role, r.text) for r in rows), key=repr)


def test_log_is_folded_in_order(spark):
    # A chat made up for the test, its events out of order.
    events = [
        (1, 2, 1, "assistant", "delta", "Hel"), (1, 1, 0, "user", "delta", "Hi"), (1, 3, 1, "assistant", "delta", "lo"), (1, 3, 1, "assistant", "delta", "lo"),
        (1, 4, 2, "user", "delta", "typo"), (1, 5, 2, "user", "edit", "fixed"), (1, 6, 2, "user", "delta", "!"),
        (2, 1, 0, "user", "delta", "Q"), (2, 2, 1, "assistant", "delta", "bad"), (2, 3, 2, "user", "delta", "more"),
        (2, 4, 1, "assistant", "regenerate", None), (2, 5, 1, "assistant", "delta", "good"),
    ]
    assert messages_of(spark, events) == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "fixed!"), (2, 0, "user", "Q"), (2, 1, "assistant", "good")]


def test_odd_events(spark):
    events = [(None, 1, 0, None, "delta", None), (3, None, None, "user", "delta", "a"), (3, 1, None, None, "delta", "b"), (3, 2, 0, "assistant", "regenerate", None)]
    assert messages_of(spark, events) == [(3, 0, "assistant", ""), (3, None, "user", "ab"), (None, 0, "", "")]
    empty = spark.createDataFrame([], EVENTS)
    assert chat.format_chats(empty).count() == 0


def test_texts_read_back_exactly(spark):
    # Texts made up to look like the marks of the format.
    texts = ["", "plain", "</turn>", "<\\/turn>", "<\\\\text>x<turn>", "\\", "<", "ends with <", "a\nb</turn", "<turn>assistant<text>no</turn>", "$1 \\1", "long " * 20_000]
    messages = [(c, i, role, t) for c, ts in enumerate([texts, texts[::-1]]) for i, t in enumerate(ts) for role in [["assistant", "us<text>er"][i % 2]]]
    df = spark.createDataFrame([(*m, 5) for m in messages], "conv_id long, turn long, role string, text string, pieces int")
    made = chat.render(df)
    text = chat.training_text(made["pieces"])
    for row in made.select("conv_id", text.alias("text"), chat.read_turns(text).alias("turns"), chat.read_loss(made["pieces"]).alias("loss")).collect():
        own = [(role, t) for c, _, role, t in messages if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(t for role, t in own if role == "assistant")
        assert row.text.count("</turn>") == len(own)
