"""Document quality rules, evaluated as a short-circuit cascade.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but never
which documents are kept. Each rule is first profiled on a sample, and the cascade then runs the rules
in descending order of rejections per second.
"""

import string
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from rowtide.llm.columns import make_text_udf, with_struct_fields
from rowtide.llm.text_measures import TextMeasures


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMeasures], bool]


class CascadeStep(NamedTuple):
    """A cascade rule and its sample statistics: documents evaluated, documents rejected and mean time per document."""

    rule: Rule
    n_reached: int
    n_rejected: int
    seconds: float


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_CAPITALS = string.ascii_uppercase.encode()
_SMALL_LETTERS = string.ascii_lowercase.encode()
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()

DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    Rule("repeated_lines", lambda text: text.dup_line_share > 0.3),
    Rule(
        "stuttering",
        lambda text: 100 * text.n_doubled_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    Rule("many_symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule(
        "odd_word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule(
        "mostly_capitals",
        lambda text: text.count_of(_CAPITALS) > text.count_of(_SMALL_LETTERS),
    ),
    Rule(
        "few_letters",
        lambda text: 2 * text.count_of(_NON_LETTER_BYTES) > text.word_chars,
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text: str = "text",
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the integer :class:`TextMeasures` attributes named in ``measures``.

    ``kept`` is true if the full text passes every rule. ``rejected_by`` names the first rule to reject
    it, which depends on the profiled order if several would. Null text is treated as empty, which the
    default rules reject as too short. ``sample_size`` only affects the rule order.
    """
    cascade = [step.rule for step in plan_cascade(docs, rules, text, sample_size)]

    def evaluate_document(content: str) -> tuple:
        text_measures = TextMeasures(content)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(text_measures)), None
        )
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(text_measures, name) for name in measures),
        )

    fields = ", ".join(
        [
            "kept: boolean",
            "rejected_by: string",
            *(f"{name}: long" for name in measures),
        ]
    )
    return with_struct_fields(
        docs, make_text_udf(lambda: evaluate_document, f"struct<{fields}>")(text)
    )


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_size: int = 2000
) -> list[CascadeStep]:
    """Order the rules by profiling them on about ``sample_size`` documents sampled from the whole table.

    Rules overlap, so each is chosen greedily by its rejections per second among the documents that passed
    the earlier rules. Rules that reject none of the remaining documents come last, cheapest first.
    """
    profiles = _profile_rules(docs, rules, text, sample_size)
    n_sampled = max(1, sum(profile.n for profile in profiles))
    mean_seconds = {
        i: max(1e-9, sum(profile.seconds[i] for profile in profiles) / n_sampled)
        for i in range(len(rules))
    }
    steps = []
    while mean_seconds:
        n_rejected = {
            i: sum(profile.n for profile in profiles if profile.verdicts[i])
            for i in mean_seconds
        }
        best = max(
            mean_seconds,
            key=lambda i: (n_rejected[i] / mean_seconds[i], -mean_seconds[i]),
        )
        steps.append(
            CascadeStep(
                rules[best],
                sum(profile.n for profile in profiles),
                n_rejected[best],
                mean_seconds.pop(best),
            )
        )
        profiles = [profile for profile in profiles if not profile.verdicts[best]]
    return steps


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str, sample_size: int
) -> list[Row]:
    """Run and time every rule on a sample of the documents.

    Return one row per combination of ``verdicts``, with its document count ``n`` and each rule's total ``seconds``.
    """

    def profile_document(content: str) -> tuple[list[bool], list[float]]:
        verdicts, seconds = [], []
        for rule in rules:
            uncached_measures = TextMeasures(content)
            start_time = time.thread_time()
            verdicts.append(bool(rule.rejects(uncached_measures)))
            seconds.append(time.thread_time() - start_time)
        return verdicts, seconds

    sample = docs.select(text).sample(
        min(1.0, sample_size / max(1, docs.count())), seed=0
    )
    profile_udf = make_text_udf(
        lambda: profile_document,
        "struct<verdicts: array<boolean>, seconds: array<double>>",
    )
    profiled = with_struct_fields(sample, profile_udf(text))
    seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    return (
        profiled.groupBy("verdicts")
        .agg(count("*").alias("n"), seconds.alias("seconds"))
        .collect()
    )
