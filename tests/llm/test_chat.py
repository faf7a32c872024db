import random

from lodestream.llm import chat


def test_round_trip_of_control_strings():
    rng = random.Random(3)
    # Made-up chat turns that hold the template's own control strings.
    parts = ["[INST]", " [/INST]", " </s>", "</s>", "[ROLE] ", " [TEXT] ", " [/TEXT]", "[TEXT]", "\\", " ", "a", "\n", "<", "[", "/s>", "INST]", "é"]
    for _ in range(4000):
        turns = [
            (rng.choice(["user", "assistant", "system", "", "[TEXT] x", " [TEXT] ", "?"]), "".join(rng.choices(parts, k=rng.randrange(6))))
            for _ in range(rng.randrange(5))
        ]
        formatted, loss = chat.format_turns(turns)
        assert chat.parse(formatted) == turns
        assert "".join(chat.unescape(formatted[a:b]) for a, b in loss) == "".join(t for r, t in turns if r == "assistant")


def test_plain_texts_are_not_changed():
    turns = [("user", "C:\\dir < 3"), ("assistant", "yes\\")]
    assert chat.format_turns(turns)[0] == "[INST] C:\\dir < 3 [/INST] yes\\ </s>"


def test_table(spark):
    # Made-up turns: a null text, a null role, a repeated row and rows out of order.
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a"), (2, 0, None, None), (3, 0, "user", "x"), (3, 0, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(frame)).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "a"), ("assistant", "b </s>")] and read[1].learned == "b </s>"
    assert [tuple(t) for t in read[2].turns] == [("", "")] and len(read[3].turns) == 2
    assert chat.format_conversations(frame.where("false")).count() == 0
