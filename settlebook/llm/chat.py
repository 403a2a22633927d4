"""Convert conversations into training examples using prefix-target expansion."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    instr,
    isnull,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from settlebook.llm.batches import sanitize_text
from settlebook.operators.frames import repartition_across_tasks, union_all
from settlebook.operators.joins import lookup_join
from settlebook.operators.ordering import assign_range_blocks, with_running_total
from settlebook.operators.rows import map_partition_rows
from settlebook.sources.scratch import materialize

# Maximum turns per row. Longer examples are split into multiple parts.
TURNS_PER_PART = 128

_ESCAPE = "\N{SYMBOL FOR ESCAPE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `turn_start`, the role, a newline, the text and `turn_end`.

    Within roles and texts, both delimiters and the tokenizer's other `reserved` tokens are
    replaced with numbered escape sequences, so that content cannot inject a fake turn.
    """

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        # Bracketed tokens cannot overlap, so fragments of other tokens never form a delimiter.
        for token in self._controls[1:]:
            if not re.fullmatch(r"<[\w/|]+>|\[[\w/|]+\]", token):
                raise ValueError(f"{token!r} is not of the form <name> or [name]")
        if self.turn_start == self.turn_end:
            raise ValueError("turns must start and end with different marks")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (_ESCAPE, self.turn_start, self.turn_end, *self.reserved)

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        """Replace control tokens and `extra_tokens` in `text` with escape sequences."""
        for code, token in enumerate((*self._controls, *extra_tokens)):
            text = replace(text, lit(token), lit(f"{_ESCAPE}{code};"))
        return text

    def unescape(self, text: Column, *extra_tokens: str) -> Column:
        """Restore the tokens replaced by `escape`."""
        for code, token in reversed(list(enumerate((*self._controls, *extra_tokens)))):
            text = replace(text, lit(f"{_ESCAPE}{code};"), lit(token))
        return text

    def render(self, turn: Column) -> Column:
        """Render a (role, text) struct as one delimited turn."""
        role = self.escape(turn["role"], "\n")
        text = self.escape(turn["text"])
        return concat(lit(self.turn_start), role, lit("\n"), text, lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs."""

        def parse_turn(rendered: Column) -> Column:
            parts = split(substr(rendered, lit(len(self.turn_start) + 1)), "\n", 2)
            role = self.unescape(parts[0], "\n")
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trainable_role: str = "assistant",
) -> DataFrame:
    """Build one training example per reply from (conv_id, turn, role, text) rows.

    An example is the first `n_turns` of a conversation, ending with the reply. Its text is the
    concatenation of its rows ordered by `part`, from 0 to `last_part`; up to TURNS_PER_PART turns
    fit in a single row. The loss mask spans loss_start to loss_end, in code points of a row's text,
    and covers only the reply text. A conversation that does not end with a reply gets an extra
    example with an empty mask and has_reply false, so the `is_last` example contains every turn.

    Rows are ordered by turn (nulls last), then role and text; duplicates count as separate turns.
    A null role or text is treated as empty, and rows with a null conv_id form one conversation.
    Extra columns are ignored, and empty input produces no examples.
    """
    return union_all(build_example_sets(turns, template, trainable_role=trainable_role))


def build_example_sets(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trainable_role: str = "assistant",
) -> Iterator[DataFrame]:
    """Yield the `expand_replies` output for single-part conversations, then for any longer ones.

    The first DataFrame is still partitioned by conv_id, so grouping on it needs no extra shuffle.
    """
    role, text = (sanitize_text(name).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("is_unnumbered"), "turn", role, text)
    # Wrap conv_id in a struct to make the join key null-safe.
    keyed = turns.select("conv_id", struct("conv_id").alias("key"), turn.alias("turn"))
    turn_count = count("*").alias("total")
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    long_conv_sizes = materialize(
        keyed.groupBy("key").agg(turn_count).where(col("total") > TURNS_PER_PART)
    )

    short_conv_turns = lookup_join(
        keyed, long_conv_sizes, ["key"], "left_anti", spread_by=["turn"]
    )
    short_convs = short_conv_turns.groupBy("conv_id").agg(
        lit(0).cast("long").alias("part"), turn_count, sorted_turns
    )
    yield _build_final_parts(short_convs, template, trainable_role)

    if not long_conv_sizes.isEmpty():
        blocks = assign_range_blocks(
            lookup_join(keyed, long_conv_sizes, ["key"], spread_by=["turn"]),
            ["key"],
            ["turn"],
        )
        parts = materialize(
            with_running_total(blocks, ["key"], ["turn"], lit(1), "place")
            .withColumn("part", floor((col("place") - 1) / TURNS_PER_PART))
            .groupBy("conv_id", "part", "total")
            .agg(sorted_turns)
        )
        final_parts = _build_final_parts(
            repartition_across_tasks(parts, "conv_id", "part"), template, trainable_role
        )
        yield final_parts.unionByName(
            _build_context_parts(final_parts, parts, template)
        )


def _build_final_parts(
    parts: DataFrame, template: ChatTemplate, trainable_role: str
) -> DataFrame:
    """Build the final part of each example, truncated after the example's last turn."""
    reply_positions = transform(
        "turns", lambda turn, i: when(turn["role"] == trainable_role, i + 1)
    )
    turn_offset = col("part") * TURNS_PER_PART
    conv_end = when(turn_offset + size("marked") == col("total"), size("marked"))
    last_turn = element_at("marked", col("end"))
    reply_chars = length(last_turn) - instr(last_turn, "\n") - len(template.turn_end)
    has_reply = array_contains("replies", col("end"))
    loss_end = length("text").cast("long") - len(template.turn_end)
    return (
        parts.withColumn("marked", transform("turns", template.render))
        .withColumn("replies", array_compact(reply_positions))
        .withColumn(
            "end", explode(array_union("replies", array_compact(array(conv_end))))
        )
        .withColumn("text", array_join(F.slice("marked", 1, col("end")), ""))
        .select(
            "conv_id",
            (turn_offset + col("end")).alias("n_turns"),
            (turn_offset + col("end") == col("total")).alias("is_last"),
            has_reply.alias("has_reply"),
            "part",
            col("part").alias("last_part"),
            "text",
            when(has_reply, loss_end - reply_chars)
            .otherwise(loss_end)
            .alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )


def _build_context_parts(
    final_parts: DataFrame, parts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Build the full, context-only parts that precede each example's final part."""
    join_key = struct("conv_id", "part").alias("key")
    texts = parts.select(
        join_key, array_join(transform("turns", template.render), "").alias("text")
    )
    context_parts = (
        final_parts.where(col("last_part") > 0)
        .drop("text")
        .withColumns(dict.fromkeys(["loss_start", "loss_end"], lit(0).cast("long")))
        .withColumn("part", explode(sequence(lit(0), col("last_part") - 1)))
        .select("*", join_key)
    )
    return lookup_join(context_parts, texts, ["key"], spread_by=["n_turns"]).drop("key")


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples to verify that formatting is lossless.

    Returns conv_id; n_turns and turns_sha256 (role and text, each newline-terminated) from the last
    example; loss_chars and loss_sha256 of all text covered by loss masks, unescaped and in order;
    and formatted_chars, the total code points across its examples. Digests are updated row by row.
    """
    start = col("loss_start")
    end = col("loss_end")
    is_last = col("is_last")
    is_final_part = col("part") == col("last_part")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part", "n_turns")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Every example shares its context parts with the last example, so only that copy is read.
    context_chars = coalesce(
        F.sum(when(is_last, col("chars"))).over(preceding_window), lit(0)
    )
    audit_df = (
        examples.where(is_last | is_final_part)
        .withColumn(
            "turns", when(is_last, template.parse(col("text"))).otherwise(array())
        )
        .withColumns(
            {
                "turn_count": size("turns"),
                "lines": array_join(lines, ""),
                "reply": template.unescape(substr("text", start + 1, end - start)),
                "chars": length("text"),
            }
        )
        .withColumn(
            "chars", when(is_final_part, context_chars + col("chars")).otherwise(0)
        )
        .sortWithinPartitions("conv_id", "part", "n_turns")
        .select("conv_id", "turn_count", "lines", "reply", "chars")
    )
    return map_partition_rows(
        audit_df,
        lambda rows: (
            _compute_digests(*conversation)
            for conversation in groupby(rows, itemgetter(0))
        ),
        f"conv_id {dict(examples.dtypes)['conv_id']}, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _compute_digests(conv_id: object, rows: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, turn_count, lines, reply, chars in rows:
        turns_hash.update(lines.encode())
        loss_hash.update(reply.encode())
        n_turns += turn_count
        loss_chars += len(reply)
        formatted_chars += chars
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
