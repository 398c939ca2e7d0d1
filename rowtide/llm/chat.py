"""Convert conversations into training examples, one per assistant reply.

Each example contains all turns up to and including one assistant turn, and the loss covers only that
turn's text. Every reply is therefore trained on exactly once, with only its original context.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rowtide.llm.columns import whole_text

# Output size is quadratic in conversation length, so examples are distributed across tasks in groups of this size.
_EXAMPLES_PER_GROUP = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``begin``, role, ``body``, text, ``end`` and a newline.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first character
    of every marker. The escaping is reversible and leaves no marker intact, so a text cannot inject a turn.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        first_chars = {marker[:1] for marker in markers}
        if any(
            len(marker) < 2
            or {"\\", "\n"} & set(marker)
            or first_chars & set(marker[1:])
            for marker in markers
        ):
            raise ValueError(
                "a marker needs an opener that only opens, more after it, and no backslash or line break"
            )
        if sum(
            marker.startswith(prefix) for marker in markers for prefix in markers
        ) > len(markers):
            raise ValueError("no marker may begin with another")

    def escape(self, text: Column) -> Column:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in astuple(self)
        )
        return regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (role, text) structs, one per turn."""
        begin, body, end = map(re.escape, astuple(self))
        turn_pattern = lit(f"(?s){begin}(.*?){body}(.*?){end}\n")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def build_prefix_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``conv_id``, ``example`` (zero-based), ``is_last``, ``text`` and the loss mask as the
    half-open code point range ``loss_start`` to ``loss_end``. Other columns are dropped. With
    ``keep_unanswered``, a conversation that does not end with a reply gets a final example with all its
    turns and an empty mask, so that every turn appears in the output.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Nothing is truncated, so a conversation, like its last example, must fit in a single Spark value.
    """
    short_examples_df, long_examples_df = build_prefix_examples_by_length(
        turns_df, template, target_role, keep_unanswered
    )
    return short_examples_df.union(long_examples_df)


def build_prefix_examples_by_length(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of :func:`build_prefix_examples` as two DataFrames, for short and long conversations.

    A short conversation is expanded in the task that assembled it, so grouping the first DataFrame by
    ``conv_id`` needs no extra shuffle. Only long ones are repartitioned, to spread their examples across tasks.
    """
    transcripts_df = _build_transcripts(
        turns_df, template, target_role, keep_unanswered
    )
    is_short = col("n_examples") <= _EXAMPLES_PER_GROUP
    short_df = transcripts_df.where(is_short).withColumn("first", lit(0))
    long_df = _explode_example_groups(transcripts_df.where(~is_short))
    return _slice_examples(short_df), _slice_examples(long_df)


def read_back(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples, for round-trip validation.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the last example, each serialised as role,
    newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under all loss
    masks, in order. ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    target_text = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed_df = examples.select(
        "conv_id",
        struct("example", template.unescape(target_text).alias("text")).alias("target"),
        length("text").alias("chars"),
        when(col("is_last"), template.parse(col("text"))).alias("turns"),
    )
    serialised_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    hashed_df = parsed_df.withColumns(
        {
            "n_turns": array_size("turns"),
            "digest": sha2(array_join(serialised_turns, ""), 256),
        }
    )
    loss_text = array_join(sort_array(collect_list("target"))["text"], "")
    return hashed_df.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _build_transcripts(
    turns_df: DataFrame, template: ChatTemplate, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation as one ``transcript``, with the offsets of its ``n_examples`` examples in ``cuts``."""
    turn_prefix = concat(
        lit(template.begin), template.escape(col("role")), lit(template.body)
    )
    turn_suffix = template.end + "\n"
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        cleaned_df.repartition("conv_id")
        .withColumn(
            "piece", concat(turn_prefix, template.escape(col("text")), lit(turn_suffix))
        )
        .withColumns(
            {
                "end": F.sum(length("piece")).over(cumulative_window),
                "is_final": lead("role").over(turn_window).isNull(),
            }
        )
    )

    end = col("end")
    is_reply = col("role") == target_role
    example_offsets = struct(
        end,
        when(is_reply, end - length("piece") + length(turn_prefix))
        .otherwise(end)
        .alias("loss_start"),
        when(is_reply, end - len(turn_suffix)).otherwise(end).alias("loss_end"),
    )
    ends_example = is_reply | (col("is_final") & lit(keep_unanswered))
    transcripts_df = offsets_df.groupBy("conv_id").agg(
        array_join(sort_array(collect_list(struct("end", "piece")))["piece"], "").alias(
            "transcript"
        ),
        sort_array(collect_list(when(ends_example, example_offsets))).alias("cuts"),
    )
    return transcripts_df.withColumn("n_examples", size("cuts"))


def _explode_example_groups(transcripts_df: DataFrame) -> DataFrame:
    """Emit one row per example group, starting at index ``first``, with the transcript truncated to the group's end."""
    group_start = col("first")
    group_starts = sequence(lit(0), col("n_examples") - 1, lit(_EXAMPLES_PER_GROUP))
    return (
        transcripts_df.withColumn("first", explode(group_starts))
        .withColumn("cuts", F.slice("cuts", group_start + 1, _EXAMPLES_PER_GROUP))
        .withColumn("transcript", left("transcript", element_at("cuts", -1)["end"]))
        .repartition("conv_id", "first")
    )


def _slice_examples(groups_df: DataFrame) -> DataFrame:
    """Explode each group into examples, each a prefix of the transcript."""
    example_index = col("first") + col("place")
    return groups_df.select("*", posexplode("cuts").alias("place", "cut")).select(
        "conv_id",
        example_index.alias("example"),
        (example_index == col("n_examples") - 1).alias("is_last"),
        left("transcript", col("cut.end")).alias("text"),
        "cut.loss_start",
        "cut.loss_end",
    )
