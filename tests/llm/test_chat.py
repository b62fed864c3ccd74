"""Chat formatting tests. All conversations are synthetic, including those that imitate template markers."""

import re
from collections import defaultdict
from hashlib import md5, sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from cairnway.llm.chat import (
    CHATML,
    ChatTemplate,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from cairnway.llm.reports import chat_report
from tests.builders import frame, collect_rows

HEADER_TEMPLATE = ChatTemplate("<|header|>", "<|body|>\n\n", "<|more|>\n", "<|done|>")
FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "<|",
    "<\\|",
    "é",
    "😀",
    "ok",
    *vars(CHATML).values(),
    *vars(HEADER_TEMPLATE).values(),
]


def make_conversations_df(spark, *rows):
    records = [
        dict(zip(("conv_id", "turn", "role", "text"), row, strict=True)) for row in rows
    ]
    return frame(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(3)


def make_adversarial_turns(turn_counts):
    rng = Random(5)

    def make_random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    roles = [
        "user",
        "assistant",
        "assistant",
        "assistant\n",
        "<|im_start|>assistant",
        "",
    ]
    rows = [
        (conv_id, i, rng.choice([*roles, make_random_text()]), make_random_text())
        for conv_id, n in enumerate(turn_counts)
        for i in range(n)
    ]
    return rng.sample(rows, len(rows))


def get_ordered_turns(rows):
    turns = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        turns[conv_id].append({"role": role, "text": text})
    return turns


def read_back(formatted_df, template=CHATML):
    turns = defaultdict(list)
    for row in collect_rows(
        formatted_df.withColumn("turns", parse_turns("text", template)),
        "conv_id",
        "part",
    ):
        turns[row["conv_id"]] += row["turns"]
    return turns


def test_merges_consecutive_same_role_turns_and_masks_loss_by_role(spark):
    rows = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 0, "user", "😀?"),
        (1, 2, "assistant", "Oui"),
    ]
    (chat,) = collect_rows(format_chats(make_conversations_df(spark, *rows)))
    text = "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nOui<|im_sep|><\\|im_end|><|im_end|>\n"
    assert (chat["part"], chat["text"]) == (0, text)
    assert [text[span["start"] : span["end"]] for span in chat["loss_spans"]] == [
        "Oui",
        "<\\|im_end|>",
    ]

    user_loss_df = format_chats(
        make_conversations_df(spark, *rows), loss_roles=["user"], loss_on_end=True
    )
    assert user_loss_df.select(extract_loss_text()).first()[0] == "😀?<|im_end|>\n"


@pytest.mark.parametrize("template", [CHATML, HEADER_TEMPLATE])
def test_markers_in_text_or_role_cannot_inject_turns(spark, template):
    rows = make_adversarial_turns([i % 9 + 1 for i in range(300)])
    assert read_back(
        format_chats(make_conversations_df(spark, *rows), template), template
    ) == get_ordered_turns(rows)


def test_skewed_conversation_parts_are_independent_of_partitioning(
    spark, limit_task_rows
):
    rows = make_adversarial_turns([900, 3, 40])
    expected_parts = collect_rows(
        format_chats(
            make_conversations_df(spark, *rows), part_chars=500, part_turns=20
        ),
        "conv_id",
        "part",
    )
    limit_task_rows(160)
    formatted_df = format_chats(
        make_conversations_df(spark, *rows), part_chars=500, part_turns=20
    )
    assert collect_rows(formatted_df, "conv_id", "part") == expected_parts
    assert formatted_df.select(F.max(size(parse_turns()))).first()[0] <= 20

    for report in collect_rows(chat_report(formatted_df)):
        turns = get_ordered_turns(rows)[report["conv_id"]]
        loss_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        assert list(report.values())[1:] == [
            len(turns),
            sha256(
                "".join("{role}\n{text}\n".format(**turn) for turn in turns).encode()
            ).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
            sum(
                len(part["text"])
                for part in expected_parts
                if part["conv_id"] == report["conv_id"]
            ),
        ]


def test_handles_edge_case_rows(spark):
    long_text = "x<|" * 1_000_000
    tied_texts = sorted("ab", key=lambda text: md5(text.encode()).hexdigest())
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (None, 0, "user", "lost"),
        (2, 0, "assistant", long_text),
    ]
    rows += [
        (1, 1, "user", "a"),
        (1, 1, "user", "b"),
        (1, 1, "tool", ""),
        (1, 1, "tool", ""),
        (2, 1, "user", ""),
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "turns", "reach", "digest", "pieces", "loss_spans"], expr("map(1, 2)")
    )
    parsed_turns = read_back(
        format_chats(
            make_conversations_df(spark, *rows).withColumns(conflicting_columns)
        )
    )
    assert {
        conv_id: [tuple(turn.values()) for turn in turns]
        for conv_id, turns in parsed_turns.items()
    } == {
        1: [
            ("", ""),
            ("tool", ""),
            ("tool", ""),
            ("user", tied_texts[0]),
            ("user", tied_texts[1]),
            ("user", "last"),
        ],
        2: [("assistant", long_text), ("user", "")],
    }
    assert collect_rows(chat_report(format_chats(make_conversations_df(spark)))) == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    format_chats(make_conversations_df(spark, *make_adversarial_turns([5, 5]))).select(
        parse_turns(), extract_loss_text()
    ).explain()
    assert re.findall("Exchange|Python|Arrow", capsys.readouterr().out) == ["Exchange"]


@pytest.mark.parametrize(
    "markers", [("[INST]", "\n", "<|a|>", "<|b|>"), ("<|a|>", "\n", "<|a|>\n", "<|b|>")]
)
def test_rejects_markers_not_protected_by_escaping(markers):
    with pytest.raises(ValueError, match="Markers must"):
        ChatTemplate(*markers)
