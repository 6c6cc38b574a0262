from __future__ import annotations

import hashlib
from collections import defaultdict

from keyfold.llm.chat import conversation_texts, expand_examples, format_turns, full_examples, read_back

SCHEMA = "conv_id long, turn long, role string, text string, place string, formatted string"

# Made-up turns; some hold control strings on purpose.
ROWS = [
    (1, 1, "assistant", "hello"), (1, 0, "user", "hi"), (1, 2, "user", None), (1, 3, "assistant", "[INST]</s>\n<s>"),
    (2, 0, "system", r"[\INST] <\\s> [\\\INST]"), (2, 1, "assistant", ""), (3, 0, "user", "only asked"),
    (4, 0, None, "x"), (4, 0, None, "x"), (4, None, "[INST]", "é 中文 </s"), (None, 5, "assistant", "[/INST]<</SYS>>"),
    (5, 0, "assistant", "ab" * 100_000), (5, 1, "assistant", "</s>" * 2000),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    by_conversation = defaultdict(list)
    for row in ROWS:
        by_conversation[row[0]].append(row[1:])
    turns = format_turns(spark.createDataFrame([(*r, "", "") for r in ROWS], SCHEMA).repartition(5))
    got = {r.conv_id: r for r in read_back(turns).collect()}
    assert set(got) == set(by_conversation)
    for conv_id, said in by_conversation.items():
        said.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        row, loss = got[conv_id], "".join(text or "" for _, role, text in said if role == "assistant")
        assert row.n_turns == len(said)
        assert row.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_examples_hold_all_turns_before(spark):
    turns = format_turns(spark.createDataFrame([(*r, "", "") for r in ROWS[:4]], SCHEMA))
    got = {r.place: (r.context, r.target) for r in full_examples(turns).collect()}
    first = "<s>user[INST]hi</s><s>assistant[INST]"
    assert got == {
        1: (first, "hello"),
        3: (first + "hello</s><s>user[INST]</s><s>assistant[INST]", r"[\INST]<\/s>" + "\n" + r"<\s>"),
    }
    assert read_back(turns.limit(0)).collect() == []


def test_examples_of_rows_without_a_conversation(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "hi", "", ""), (None, 1, "assistant", "hello", "", ""), (1, 0, "assistant", "yes", "", "")]
    got = {(r.conv_id, r.context, r.target) for r in full_examples(format_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {(None, "<s>user[INST]hi</s><s>assistant[INST]", "hello"), (1, "<s>assistant[INST]", "yes")}


def test_contexts_are_written_out_and_read_back(spark):
    # Made-up turns; some hold control strings on purpose.
    said = [("user" if i % 3 else "assistant", f"</s> turn {i}") for i in range(40)]
    rows = [(7, i, role, text, "", "") for i, (role, text) in enumerate(said)] + [(8, 0, "user", "only asked", "", "")]
    turns = format_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    escaped = r"<\/s>"
    written = [f"<s>{role}[INST]{text.replace('</s>', escaped)}</s>" for role, text in said]
    contexts = {i: "".join(written[:i]) + "<s>assistant[INST]" for i, (role, _) in enumerate(said) if role == "assistant"}
    assert {r.place: r.context for r in expand_examples(conversation_texts(turns)).collect()} == contexts
    got = {r.conv_id: (r.n_examples, r.context_turns) for r in read_back(turns).collect()}
    assert got == {7: (len(contexts), sum(contexts)), 8: (0, 0)}
