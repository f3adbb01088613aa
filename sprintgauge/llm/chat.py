"""Convert conversations into training examples, one per assistant turn.

Each example contains all earlier turns as context and ends with the reply. The loss mask covers only that
reply, so every reply is trained on exactly once, with its original context.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from sprintgauge.functions.lists import collect_ordered_list
from sprintgauge.llm.corpus import text_or_empty

_TAG = r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]"


@dataclass(frozen=True)
class ChatTemplate:
    """Serialization format of a turn: `turn_start`, the role, `role_end`, the text, `turn_end`.

    Any marker or model-`reserved` token inside a role or text is escaped by inserting a backslash after its
    first character, as in `<\\/s>`. A token that already has backslashes there gets one more, so escaping is
    lossless and no text can inject a turn.
    """

    turn_start: str = "<s>[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(re.fullmatch(f"(?:{_TAG})+", marker) for marker in self._markers):
            raise ValueError("Markers must consist of tags such as <s> or [INST]")

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _inside_tags(self, suffix_pattern: str) -> str:
        """Build a regex matching the opening bracket of a special token, escaped or not, then `suffix_pattern`."""
        tags = sorted(set(re.findall(_TAG, "".join(self._markers))))
        bracket_pattern = "|".join(
            rf"\Q{tag[0]}\E(?=\\*+\Q{tag[1:]}\E)" for tag in tags
        )
        return f"({bracket_pattern}){suffix_pattern}"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._inside_tags(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._inside_tags(r"\\"), "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted example into the `role` and `text` of each turn."""
        turn_pattern = lit(
            rf"(?s)\Q{self.turn_start}\E(.*?)\Q{self.role_end}\E(.*?)\Q{self.turn_end}\E"
        )
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per reply.

    Returns `conv_id`, `example` (zero-based), `formatted`, `loss_start`, `loss_end` and `is_whole`.

    The loss mask covers the reply text, as zero-based code point offsets with an exclusive end; the end marker
    immediately follows it. `is_whole` flags the example that contains every turn. With `keep_unanswered`, a
    conversation that does not end in a reply also gets such an example, with an empty mask, so no turn is lost.

    Every row is a turn, including duplicates. Turns are ordered by `turn`, nulls last, with ties broken by role
    and text. A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and other
    columns are ignored. Each conversation is processed in a single task, since its last example holds the full
    conversation in one string.
    """
    role = coalesce("role", lit(""))
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    formatted_turns = (
        turns.select(
            "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
        )
        .repartition("conv_id")
        .withColumns({"header": header, "body": template.escape(col("text"))})
        .withColumn(
            "length", length("header") + length("body") + len(template.turn_end)
        )
        .withColumn(
            "end",
            F.sum("length").over(
                turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )

    is_reply = col("role") == trained_role
    boundary = struct(
        "end", when(is_reply, length("body")).otherwise(0).alias("trained")
    )
    turn_text = concat("header", "body", lit(template.turn_end))
    reply_bounds = sort_array(collect_list(when(is_reply, boundary)))
    conversations = formatted_turns.groupBy("conv_id").agg(
        array_join(collect_ordered_list(turn_text, ["end"]), "").alias("whole"),
        F.max("end").alias("whole_length"),
        (
            array_union(reply_bounds, array(F.max(boundary)))
            if keep_unanswered
            else reply_bounds
        ).alias("cuts"),
    )

    loss_end = col("cut.end") - len(template.turn_end)
    return conversations.select("*", posexplode("cuts").alias("example", "cut")).select(
        "conv_id",
        "example",
        left("whole", col("cut.end").cast("int")).alias("formatted"),
        (loss_end - col("cut.trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("cut.end") == col("whole_length")).alias("is_whole"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums of each conversation's examples, for reconciliation with the source.

    `turns_sha256` hashes the role, a newline, the text and a newline for every turn in the full-conversation
    example. `loss_sha256` hashes the unescaped text under all loss masks, in order. `formatted_chars` is the
    total length of all examples.
    """
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    loss_text = template.unescape(col("formatted").substr(start + 1, end - start))
    parsed_conversations = examples.groupBy("conv_id").agg(
        flatten(
            collect_list(when(col("is_whole"), template.read_turns(col("formatted"))))
        ).alias("turns"),
        array_join(collect_ordered_list(loss_text, ["example"]), "").alias("loss"),
        F.sum(length("formatted")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
