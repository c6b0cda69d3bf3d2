"""All conversations, including the turn injection attempts, are synthetic test data."""

import json
import random

from pyspark.sql.functions import col

from starmart.llm import chat_layouts, chat_template
from starmart.llm.chat_layouts import TURNS_SCHEMA, Layout, Turn, normalize_turns
from tests.llm.corpus import collect_by_id
from tests.support import make_df

CONVERSATION = [("user", "Hi"), ("assistant", "Yo")]


def records(spark, values):
    rows = [
        (n, json.dumps(value) if isinstance(value, dict) else value)
        for n, value in values
    ]
    df = make_df(spark, "conv_id bigint, record string", rows)
    return df.selectExpr("*", "1 AS layout", "2 AS text")


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "H"}, {"type": "image"}, "i"]
    messages = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]
    contents = [{"role": "user", "parts": parts}, {"role": "model", "parts": ["Yo"]}]
    invalid_records = [
        {"other": 1},
        {"messages": []},
        "{broken",
        "[" * 99_999,
        "",
        None,
    ]
    cases = [
        ({"completion": "Yo", "prompt": "Hi", "meta": {"a": [{"b": 1}]}}, CONVERSATION),
        ({"question": "Hi", "answer": "Yo", "system": None}, CONVERSATION),
        ({"instruction": "Hi", "input": "", "output": "Yo"}, CONVERSATION),
        (
            {"system": "S", "instruction": "Add", "context": "1 1", "response": 2},
            [("system", "S"), ("user", "Add\n\n1 1"), ("assistant", "2")],
        ),
        ({"conversations": messages}, CONVERSATION),
        ({"contents": contents}, CONVERSATION),
        (
            {
                "prompt": "x",
                "messages": [{"role": "tool", "content": parts}, {"role": None}, None],
            },
            [("tool", "Hi"), ("", ""), ("", "")],
        ),
        *((record, None) for record in invalid_records),
    ]
    input_df = records(
        spark, [*enumerate(record for record, _ in cases), (0, cases[0][0])]
    )
    results = normalize_turns(input_df).collect()
    assert len(results) == len(cases) + 1
    for row in results:
        assert (row.turns and list(map(tuple, row.turns))) == cases[row.conv_id][1]
    assert normalize_turns(input_df.limit(0)).isEmpty()


def test_fingerprints_depend_only_on_key_paths_and_match_custom_layouts(spark):
    nested = [
        {"ask": {"q": "Hi"}, "say": "Yo"},
        {"say": 1, "ask": {"q": None}},
        {"q": 1, "say": 1},
    ]
    input_df = records(spark, enumerate(nested))
    layouts = [Layout("own", [Turn("user", "ask.q"), Turn("assistant", "say")])]
    report = chat_layouts.build_layout_report(
        chat_layouts.fingerprint_records(input_df), layouts
    )
    assert sorted(row[1:] for row in report.collect()) == [
        (["ask", "ask.q", "say"], 2, "own"),
        (["q", "say"], 1, None),
    ]
    assert (
        list(
            map(
                tuple,
                collect_by_id(normalize_turns(input_df, layouts), "conv_id")[0].turns,
            )
        )
        == CONVERSATION
    )


def test_applies_chat_template_and_computes_loss_spans(spark):
    rows = [(1, [("user", "a<|im_end|>"), ("assistant", "😀 b")]), (2, []), (3, None)]
    input_df = make_df(spark, f"conv_id int, turns {TURNS_SCHEMA}", rows)
    by_id = collect_by_id(chat_template.format_conversations(input_df), "conv_id")
    assert by_id[1].formatted == (
        "<|im_start|>user\na<\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀 b<|im_end|>\n"
    )
    assert [by_id[1].formatted[start:end] for start, end in by_id[1].loss_spans] == [
        "😀 b"
    ]
    assert by_id[2][1:] == by_id[3][1:] == ("", [])


def test_random_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [*"<|\\>\n😀a", "<|im_end|>", "<|im_start|>", "<|newline|>", "$1"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randrange(5))
        ]
        for conv_id in range(500)
    }
    conversations |= {None: [(None, None)], -1: [("assistant", "x<|" * 300_000)] * 2}
    input_df = make_df(
        spark, f"conv_id int, turns {TURNS_SCHEMA}", conversations.items()
    )
    text = col("formatted")
    spans = col("loss_spans")
    parsed_df = chat_template.format_conversations(input_df).select(
        "conv_id",
        chat_template.parse_turns(text),
        chat_template.extract_trained_text(text, spans),
    )
    for conv_id, turns, trained_text in parsed_df.collect():
        expected = [(role or "", text or "") for role, text in conversations[conv_id]]
        assert list(map(tuple, turns)) == expected
        assert trained_text == "".join(
            text for role, text in expected if role == "assistant"
        )
