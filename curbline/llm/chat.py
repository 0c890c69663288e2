"""Format conversations as training samples and parse them back, using only built-in Spark functions.

A sample starts with ``<s>``. Consecutive turns with the same role are merged into one block and
delimited by ``[SEP]``::

    <s>[SYS]Be brief.[/SYS][INST]Hi.[SEP]Anyone there?[/INST][ANS]Yes.</s>

Any other role is named explicitly, as in ``[ROLE]tool[TEXT]42[/TEXT]``. A control string inside a
text is escaped with a backslash after its first character, as in ``[\\INST]``; if it already has
backslashes there, one more is added. This prevents marker injection and keeps escaping reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from curbline.llm.corpus import text_or_empty
from curbline.operators.lookup import Lookup
from curbline.schemas import require_columns
from curbline.workspace import store

TURNS_PER_PART = 1024
TRAINED_ROLE = "assistant"

START, SEPARATOR = "<s>", "[SEP]"
# Opening and closing block markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values())
CONTROL_STRINGS = (START, SEPARATOR, *_OPENERS, *_CLOSERS, ROLE, TEXT, END_TEXT)


def _regex_alternation(*strings: str) -> str:
    return "|".join(map(re.escape, strings))


_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{_regex_alternation(*(control[1:] for control in CONTROL_STRINGS))}))"
)
_ROLE_HEADER_PATTERN = f"{re.escape(ROLE)}(.*?){re.escape(TEXT)}"


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Restore the control strings escaped by ``escape``."""
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def _role_marker(role: Column, marker_idx: int, default: Column) -> Column:
    role_cases = [
        when(role == name, markers[marker_idx])
        for name, markers in ROLE_MARKERS.items()
    ]
    return coalesce(*role_cases, default)


def _group_role_blocks(roles: Column) -> Column:
    """Run-length encode roles into blocks, each with its 1-based ``first`` index and ``size``."""

    def add_turn(blocks: Column, role: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField("size", last_block["size"] + 1)
        start_idx = coalesce(last_block["first"] + last_block["size"], lit(1))
        new_block = struct(
            role.alias("role"), start_idx.alias("first"), lit(1).alias("size")
        )
        merged_blocks = concat(
            F.slice(blocks, 1, size(blocks) - 1), array(extended_block)
        )
        return when(last_block["role"] == role, merged_blocks).otherwise(
            concat(blocks, array(new_block))
        )

    empty_blocks = array().cast("array<struct<role: string, first: int, size: int>>")
    return aggregate(roles, empty_blocks, add_turn)


def _wrap_with_markers(block: Column) -> Column:
    """Return the block's escaped ``texts``, each with its leading and trailing markers."""
    role = block["role"]
    open_marker = _role_marker(role, 0, concat(lit(ROLE), escape(role), lit(TEXT)))
    close_marker = _role_marker(role, 1, lit(END_TEXT))

    def wrap_turn(text: Column, idx: Column) -> Column:
        return struct(
            when(idx == 0, open_marker).otherwise(SEPARATOR).alias("before"),
            escape(text).alias("text"),
            when(idx == block["size"] - 1, close_marker).otherwise("").alias("after"),
            (role == TRAINED_ROLE).alias("is_trained"),
        )

    return transform(F.slice("texts", block["first"], block["size"]), wrap_turn)


def _loss_spans(wrapped_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + length(turn["before"])
        end = start + length(turn["text"])
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return struct(
            (end + length(turn["after"])).alias("offset"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
    return aggregate(
        wrapped_turns, struct(lit(len(START)).alias("offset"), empty_spans), add_turn
    )["spans"]


def _build_samples(turns_df: DataFrame) -> DataFrame:
    wrapped_df = (
        turns_df.groupBy("conv_id", "part", "n_parts")
        .agg(sort_array(collect_list("one")).alias("all"))
        .withColumn("texts", col("all.text"))
        .withColumn(
            "framed",
            flatten(transform(_group_role_blocks(col("all.role")), _wrap_with_markers)),
        )
    )
    rendered_turns = transform(
        "framed", lambda turn: concat(turn["before"], turn["text"], turn["after"])
    )
    return wrapped_df.select(
        "conv_id",
        "part",
        "n_parts",
        concat_ws("", lit(START), rendered_turns).alias("formatted"),
        _loss_spans(col("framed")).alias("loss_spans"),
    )


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part`` based on its rank in the conversation, and add ``n_parts``.

    Turns are sorted into evenly sized range partitions, so only the per-partition counts of a
    conversation are shuffled to a single task.
    """
    # Break ties by input partition so that heavily duplicated turns spread across partitions.
    sorted_df = turns_df.withColumn("origin", spark_partition_id()).orderBy(
        "conv_id", "one", "origin"
    )
    run_key = struct("conv_id", spark_partition_id().alias("slice")).alias("run")
    indexed_df = store(
        sorted_df.select(run_key, "one", monotonically_increasing_id().alias("place"))
    )
    run_stats_df = indexed_df.groupBy("run").agg(
        count("*").alias("n_rows"), F.min("place").alias("first")
    )
    conv_window = Window.partitionBy("run.conv_id")
    n_preceding = F.sum("n_rows").over(conv_window.orderBy("run.slice")) - col("n_rows")
    window_columns = {
        "offset": n_preceding - col("first"),
        "n_turns": F.sum("n_rows").over(conv_window),
    }
    offset_lookup = Lookup.of(run_stats_df.withColumns(window_columns))

    def get_part_index(rank: Column) -> Column:
        return call_function("div", rank, lit(turns_per_part))

    return offset_lookup.joined_to(
        indexed_df, ["run"], key_counts=offset_lookup.table
    ).select(
        "run.conv_id",
        "one",
        get_part_index(col("place") + col("offset")).alias("part"),
        (get_part_index(col("n_turns") - 1) + 1).alias("n_parts"),
    )


def format_chats(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training samples.

    Returns ``conv_id``, a zero-based ``part``, ``n_parts``, the ``formatted`` text and its
    ``loss_spans``: the ``[start, end)`` code point ranges of the assistant's texts. Conversations
    are split every ``turns_per_part`` rows to limit how much a single task collects. ``turn`` is
    only a sort key, so it may have gaps or be a timestamp.

    A null role or text is treated as empty, and a null turn sorts first. Ties on turn are broken
    by role and text, and duplicate rows are kept. Rows with a null ID form one conversation.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    require_columns(turns_df, "conv_id", "turn", "role", "text")
    if turns_per_part < 1:
        raise ValueError(f"A part needs at least one turn, not {turns_per_part}")
    turn_struct = struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    keyed_df = turns_df.select(
        "conv_id", xxhash64("conv_id").alias("key"), turn_struct.alias("one")
    )
    turn_counts_df = keyed_df.groupBy("key").agg(count("*").alias("n_rows"))
    long_conv_lookup = Lookup.of(turn_counts_df.where(col("n_rows") > turns_per_part))
    single_part = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if not long_conv_lookup.n_rows:
        return _build_samples(keyed_df.withColumns(single_part))
    short_df, long_df = (
        long_conv_lookup.joined_to(
            keyed_df, ["key"], how, key_counts=long_conv_lookup.table
        )
        for how in ("left_anti", "left_semi")
    )
    return _build_samples(short_df.withColumns(single_part)).union(
        _build_samples(_split_conversations(long_df, turns_per_part))
    )


def _block_to_turns(block: Column) -> Column:
    role_cases = [
        when(block.startswith(open_marker), name)
        for name, (open_marker, _) in ROLE_MARKERS.items()
    ]
    role = coalesce(
        *role_cases,
        unescape(regexp_extract(block, rf"(?s)\A{_ROLE_HEADER_PATTERN}", 1)),
    )
    body = regexp_replace(
        block, rf"(?s)\A(?:{_regex_alternation(*_OPENERS)}|{_ROLE_HEADER_PATTERN})", ""
    )
    texts = transform(split(body, re.escape(SEPARATOR)), unescape)
    return transform(texts, lambda text: struct(role.alias("role"), text.alias("text")))


def parse_chats(samples_df: DataFrame) -> DataFrame:
    """Parse samples produced by ``format_chats``.

    Adds ``turns``, an array of ``role`` and ``text`` structs, and ``loss_text``: the text covered
    by the loss spans, unescaped and concatenated without a separator.
    """
    require_columns(samples_df, "formatted", "loss_spans")
    body = substr("formatted", lit(len(START) + 1))
    blocks = array_remove(split(body, _regex_alternation(*_CLOSERS, END_TEXT)), "")

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substr("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    return samples_df.withColumns(
        {
            "turns": flatten(transform(blocks, _block_to_turns)),
            "loss_text": concat_ws("", transform("loss_spans", extract_span_text)),
        }
    )
