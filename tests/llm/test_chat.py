"""Conversations below are invented for the tests."""

from ledgerlens.llm import chat

SNAPSHOTS = {
    1: [("user", "hi"), ("assistant", "hello")],
    2: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    3: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    4: [("assistant", "hello"), ("user", "hi")],
    5: [("user", None)],
    6: [("user", "hi"), ("user", "hello")],
    7: [(None, "")],
}


def test_only_maximal_conversations_are_rendered(spark):
    rows = [(c, i, role, text, 9) for c, turns in SNAPSHOTS.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns int").repartition(4)
    out = {r.conv_id: (r.n_turns, r.chat) for r in chat.format_conversations(df).collect()}
    assert set(out) == {2, 4, 5, 6, 7}
    assert out[2] == (3, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>")
    assert out[5] == (1, "<|im_start|>user\n<|im_end|>")
    assert chat.format_conversations(df.filter("conv_id < 0")).count() == 0


def test_repeated_rows_and_null_ids(spark):
    df = spark.createDataFrame([(None, 0, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b")], "conv_id long, turn int, role string, text string")
    out = {r.conv_id: r.n_turns for r in chat.format_conversations(df).collect()}
    assert out == {None: 1, 1: 2}
