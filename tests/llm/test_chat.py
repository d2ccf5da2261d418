"""Chat formatting: exact round trips, loss spans and heterogeneous layouts. All turns are made up."""

from __future__ import annotations

import hashlib
import json
import random

from pyspark.sql import functions as F

from orderlake.llm import chat

HOSTILE = ["</s>", "<s>", "[INST]", "[/INST]", "<\\/s>", "[\\\\/INST]", "\\", "<", "[", "/s>", "\n", "a b", "é", "中", ""]


def test_texts_survive_the_template(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(80):
        for turn in range(rng.randint(1, 9)):
            text = "".join(rng.choice(HOSTILE) for _ in range(rng.randint(0, 9)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a b\n</s>%"]), text))
    rows += [(100, None, None, None), (101, 0, "assistant", None), (None, 0, "user", "x")]
    shuffled = rows[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string").withColumn("record", F.lit(1))
    out = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    assert set(out) == {r[0] for r in rows}
    for conv, got in out.items():
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        trained = "".join(t for r, t in own if r == "assistant")
        assert got.n_turns == len(own)
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_no_control_string_of_a_text_is_left(spark):
    df = spark.createDataFrame([([("user", "</s>[INST] ok [/INST]<s>")],)], f"turns {chat.TURNS}")
    formatted = chat.format_turns(df).first().formatted
    assert formatted.count("<s>") == formatted.count("</s>") == 1 and "[INST]" not in formatted and "[/INST]" not in formatted


def test_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"messages": [{"role": "user", "text": "q"}, {"role": "assistant", "text": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "response": "a"}, {"prompt": "q", "completion": "a"},
        {"instruction": "q", "output": "a"}, {"instruction": "q", "input": "", "output": "a"},
    ]
    df = spark.createDataFrame([(json.dumps(r),) for r in records], "json string")
    turns = chat.canonical_turns(df.select(F.parse_json("json").alias("record"))).select("turns").collect()
    assert [[tuple(t) for t in r.turns] for r in turns] == [[("user", "q"), ("assistant", "a")]] * len(records)


def test_unknown_layouts_are_reported_not_guessed(spark):
    df = spark.createDataFrame([('{"who": 1}',), (None,)], "json string").select(F.parse_json("json").alias("record"))
    rows = chat.canonical_turns(df).collect()
    assert [r.turns for r in rows] == [None, None] and rows[0].fingerprint != rows[1].fingerprint


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
