"""Line deduplication as an exact set-similarity self-join.

1. Count all tokens in the corpus, to order each line's tokens from rare to common.
2. Summarise every line and drop exact duplicates, keeping the first occurrence.
3. Join the remaining lines on their prefix tokens, filter the pairs, and verify their similarity.
4. Rebuild each text from the lines that have no earlier match.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    ltrim,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from rowtide.functions.columns import spare_name, with_barrier_column
from rowtide.llm.columns import whole_text
from rowtide.llm.lines.filters import JaccardBounds
from rowtide.llm.lines.rarity import compute_frequency_levels
from rowtide.llm.lines.search import SearchPlan, find_near_duplicate_lines
from rowtide.llm.lines.summaries import LINE_KEY, summarise_lines
from rowtide.llm.lines.tokens import WHITESPACE
from rowtide.llm.phases import run_phase
from rowtide.llm.prefilter import build_bitmap_filter
from rowtide.storage import materialize

_DOCUMENT_KEY = ["doc", "doc_hash"]
_MAX_DOC_ID = (1 << 63) - 1


def dedup_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    plan: SearchPlan = SearchPlan(),
) -> DataFrame:
    """Remove from ``text`` every line that is similar to an earlier one; add ``n_lines`` and ``removed_lines``.

    Two lines are similar if the Jaccard index of their token sets is at least ``similarity``. Tokens
    are split on ASCII whitespace, with A to Z lower-cased. Lines are ordered by the integer ``doc_id``,
    nulls last, then by line number. An earlier line counts as a match even if it is itself removed.
    ``n_lines`` is the original line count, and ``removed_lines`` lists the zero-based indices of removed lines.

    Lines without tokens are always kept. A null text stays null and has no lines; a text with all lines
    removed becomes empty. Rows with the same id and text are treated as one document and get the same
    result. For rows with the same id but different texts, a hash of the text breaks ties.
    """
    jaccard = JaccardBounds(similarity)
    doc_order = coalesce(col(doc_id).cast("long"), lit(_MAX_DOC_ID))
    doc_hash = xxhash64(doc_id, text)
    texts = docs.select(
        doc_order.alias("doc"),
        doc_hash.alias("doc_hash"),
        whole_text(text).alias("text"),
    )
    retained_df = run_phase(
        docs.sparkSession,
        lambda: _collect_line_numbers(_find_retained_lines(texts, jaccard, plan)),
    )

    temp_cols = [spare_name(name) for name in retained_df.columns]
    lines_col = spare_name("lines")
    retained_col = temp_cols[2]
    joined_df = docs.join(
        retained_df.toDF(*temp_cols),
        (doc_order == col(temp_cols[0])) & (doc_hash == col(temp_cols[1])),
        "left",
    )
    joined_df = with_barrier_column(
        joined_df, lines_col, coalesce(split(text, "\n"), array())
    )
    line_numbers = transform(lines_col, lambda _, line_no: line_no)
    blank_line_numbers = F.filter(
        line_numbers,
        lambda line_no: ltrim(col(lines_col)[line_no], lit(WHITESPACE)) == "",
    )
    joined_df = joined_df.withColumn(
        retained_col,
        sort_array(concat(coalesce(retained_col, array()), blank_line_numbers)),
    )
    retained_lines = transform(retained_col, lambda line_no: col(lines_col)[line_no])
    output_columns = {
        text: when(col(text).isNotNull(), array_join(retained_lines, "\n")),
        "n_lines": size(lines_col).cast("long"),
        "removed_lines": array_except(line_numbers, retained_col),
    }
    return joined_df.withColumns(output_columns).drop(lines_col, *temp_cols)


def _find_retained_lines(
    texts: DataFrame, jaccard: JaccardBounds, plan: SearchPlan
) -> DataFrame:
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(texts, plan.slot_bits)
    )
    # Spark applies the row_number limit per task before the shuffle, so millions of duplicates do not create a hot key.
    ranked_df = summarise_lines(texts, broadcast_levels, jaccard).withColumn(
        "copy", row_number().over(Window.partitionBy("digest").orderBy(*LINE_KEY))
    )
    distinct_df = materialize(ranked_df.where(col("copy") == 1).drop("digest", "copy"))
    near_duplicates_df = find_near_duplicate_lines(
        distinct_df, partial(_fetch_line_texts, texts), broadcast_levels, jaccard, plan
    )
    return distinct_df.select(*LINE_KEY).join(
        near_duplicates_df, list(LINE_KEY), "left_anti"
    )


def _fetch_line_texts(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up ``text`` for a small set of lines. A bitmap prefilter keeps nearly all others out of the shuffle."""
    line_hash = xxhash64(*LINE_KEY)
    requested_df = materialize(lines.withColumn("line_hash", line_hash))
    all_lines_df = texts.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    candidates_df = all_lines_df.withColumn("line_hash", line_hash).where(
        build_bitmap_filter(requested_df, "line_hash")
    )
    return candidates_df.join(requested_df, list(LINE_KEY), "left_semi").drop(
        "line_hash"
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_DOCUMENT_KEY).agg(collect_list("line_no").alias("numbers"))
