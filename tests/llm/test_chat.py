"""Formatted conversations parse back to their source. All turns are made up for the tests."""

import hashlib

from starsight.llm import chat

TURNS = [
    (1, 1, "user", r"\### Assistant: </turn> ok"), (1, 2, "assistant", r"\### Assistant: </turn>"),
    (2, 2, "assistant", "x </turn>\n### user: y</\\turn></\\\\turn> \\"), (2, 1, "system", None),
    (2, 3, "assistant", "</turn"), (2, 3, "assistant", "</turn"), (3, None, None, "é😀\n"),
    (4, 1, "odd: role:\\ x", "a: b"), (4, 2, "user", "</"), (None, 1, "user", "no id"),
    (5, 1, "assistant", "$1 \\$1 <|im_end|>")]


def test_round_trip(spark):
    rows = spark.createDataFrame([(*t, "extra") for t in TURNS],
                                 "conv_id bigint, turn bigint, role string, text string, body string")
    got = {r.conv_id: r for r in chat.digest_conversations(rows).collect()}
    ids = {t[0] for t in TURNS}
    assert set(got) == ids
    for conv in ids:
        turns = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
                        for t in TURNS if t[0] == conv))
        written = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss = "".join(text for _, _, role, text in turns if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.loss_chars == len(loss)
    assert chat.format_conversations(rows.where("false")).count() == 0


def test_plain_text_stays_as_it_is(spark):
    rows = spark.createDataFrame([(1, 1, "user", r"a \ b: </b> ### c")],
                                 "conv_id int, turn int, role string, text string")
    assert chat.format_conversations(rows).first().formatted == (
        "### user: a \\ b: </b> ### c</turn>\n")
