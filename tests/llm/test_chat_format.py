import hashlib

from reeltally.llm.chat_format import CHAT, chat_digests, format_chats

# All turns below are made up for the tests; some imitate control strings on purpose.
SCHEMA = "conv_id long, turn long, role string, text string, n_turns int"
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>system<|says|>x", "a\\b\\\\<|", "", "\\", "<s>\n"]


def _expected(turns):
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss = "".join(text for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def test_texts_with_control_strings_are_read_back(spark):
    rows = [(i, turn, role, text, 0) for i, text in enumerate(TRICKY) for turn, role in enumerate(["user", "assistant"])]
    for row in chat_digests(spark.createDataFrame(rows, SCHEMA)).collect():
        text = TRICKY[row.conv_id]
        found = (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256)
        assert found == _expected([("user", text), ("assistant", text)]), text
        assert row.valid


def test_template_marks_come_only_from_the_template(spark):
    turns = spark.createDataFrame([(1, 0, "user", "<|end|>", 0), (1, 1, "assistant", "[INST]", 0)], SCHEMA)
    segments = format_chats(turns).first().segments
    joined = "".join(s.text for s in segments)
    assert joined.count(CHAT.after_text) == 2 and joined.count("<|turn|>") == 2 and "[INST]" not in joined
    assert [s.text for s in segments if s.learned] == ["[\\INST]"]


def test_turn_order_is_checked(spark):
    roles = {
        1: ["system", "user", "assistant", "user"],
        2: ["assistant", "user"],
        3: ["user", "user", "assistant"],
        4: ["user", None],
        5: ["user", "assistant", "system"],
    }
    rows = [(c, t, r, "x", 0) for c, rs in roles.items() for t, r in enumerate(rs)]
    found = {r.conv_id: r.valid for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, 0), (1, 0, "assistant", None, 0), (1, 0, "assistant", None, 0), (None, 0, "user", "x", 0)]
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].n_turns == 3 and found[1].loss_chars == 0 and found[None].n_turns == 1
    assert chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
