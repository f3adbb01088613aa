"""Tests for prefix-target expansion. All conversations defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from sprintgauge.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_examples,
    expand_replies,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_clashing_columns

PIPED_TEMPLATE = ChatTemplate("<|start|>", "<|message|>", "<|end|>", reserved=())


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected[conv_id] = (len(turns), turns_digest, len(loss_text), loss_digest)
    return expected


def test_expands_each_reply_with_preceding_turns(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé🙂"),
        ("user", "</s>"),
        ("assistant", "No"),
        ("user", "Bye"),
    ]
    examples = expand_replies(
        make_turns_df(
            spark, [(1, turn, *msg) for turn, msg in enumerate(messages)][::-1]
        )
    )
    first = "<s>[ROLE]user[/ROLE]Hi</s><s>[ROLE]assistant[/ROLE]Hé🙂</s>"
    second = first + "<s>[ROLE]user[/ROLE]<\\/s></s><s>[ROLE]assistant[/ROLE]No</s>"
    assert [
        (n, text, text[start:end], is_complete)
        for _, n, text, start, end, is_complete in collect_sorted_rows(examples)
    ] == [
        (0, first, "Hé🙂", False),
        (1, second, "No", False),
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, PIPED_TEMPLATE])
def test_round_trips_injected_markers_nulls_ties_and_duplicates(spark, template):
    rng = random.Random(1)
    fragments = (
        "< [ \\ s> /s> </s> <s>[ROLE] /ROLE] [INST] |end|> <|start|> $1 \n".split(" ")
    )
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    roles = ["user", "assistant", "assistant", None, "[/ROLE]<|message|>"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [*adversarial_texts, *EDGE_CASE_TEXTS, prose("long", 30_000)]
    ]
    rows += [*rows[:20], (99, 0, "user", "unanswered")]
    audit = audit_examples(
        expand_replies(make_turns_df(spark, rows), template, keep_unanswered=True),
        template,
    )
    assert {row[0]: row[1:5] for row in audit.collect()} == expected_audit(rows)


def test_round_trips_sample_conversations(spark, sample):
    turns = spark.read.parquet(f"{sample}/conversations.parquet")
    audit = audit_examples(expand_replies(turns, keep_unanswered=True))
    assert {row[0]: row[1:5] for row in audit.collect()} == expected_audit(
        turns.collect()
    )


def test_escapes_reserved_strings(spark):
    escaped = (
        spark.range(1)
        .select(DEFAULT_TEMPLATE.escape(lit("[INST] a<b> [\\/INST]")))
        .first()[0]
    )
    assert escaped == "[\\INST] a<b> [\\\\/INST]"


def test_empty_input_returns_no_examples(spark):
    assert audit_examples(expand_replies(make_turns_df(spark, []))).isEmpty()


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="tags"):
        ChatTemplate(turn_end="\n")
