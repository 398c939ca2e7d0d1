import random
import re
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from rowtide.llm.quality import DEFAULT_RULES, Rule, apply_quality_rules, plan_cascade
from rowtide.llm.queries import read_table
from rowtide.llm.text_measures import TextMeasures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    random_text,
)
from tests.support.spark import sample_data_dir

TEXT_FRAGMENTS = ["a ", "a ", "a a a a ", "é#", "\n", "\r", "\xa0", "<"]


@settings(max_examples=300, deadline=None)
@given(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join))
def test_measures_match_their_definitions(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(8)
    }
    measures = TextMeasures(text)
    assert (measures.n_words, measures.word_chars) == (len(words), sum(map(len, words)))
    assert (measures.n_symbols, measures.n_repeat_words) == (
        len(re.findall("[#*$%&|<>]", text)),
        len(repeated),
    )
    assert measures.n_doubled_words == len(words) - len(list(groupby(words)))
    assert measures.n_dup_lines == sum(
        line in lines[:i] for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
    )


def test_default_rules_reject_violations_and_keep_valid_text(spark):
    rng = random.Random(10)
    line = random_text(rng, 6)
    # Each text deliberately violates one rule.
    invalid_texts = {
        "too_short": random_text(rng, 19),
        "repeated_passages": f"{line} {line} " * 3,
        "repeated_lines": "\n".join(f"{line}\n{random_text(rng, 2)}" for _ in range(9)),
        "stuttering": " ".join(
            word for word in random_text(rng, 8).split() for _ in range(4)
        ),
        "many_symbols": random_text(rng, 50).replace(" ", " | ", 9),
        "odd_word_length": " ".join(
            random_text(rng, 5).replace(" ", "") for _ in range(30)
        ),
        "mostly_capitals": random_text(rng, 50).upper(),
        "few_letters": " ".join(map(str, range(1000, 1050))),
    }
    valid_texts = [
        random_text(rng, 20),
        random_text(rng, 100_000),
        random_text(rng, 50).translate(str.maketrans("waeioubdklm", "ваеиоубдклм")),
    ]
    rows = collect_sorted(
        apply_quality_rules(
            make_documents_df(
                spark, [*invalid_texts.values(), *valid_texts, *EDGE_CASE_TEXTS]
            )
        )
    )
    assert (
        list(invalid_texts)
        == [rule.name for rule in DEFAULT_RULES]
        == [row.rejected_by for row in rows[: len(invalid_texts)]]
    )
    assert [row.kept for row in rows] == [False] * len(invalid_texts) + [True] * len(
        valid_texts
    ) + [False] * len(EDGE_CASE_TEXTS)


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_documents(spark):
    def make_rule(name: str, cost: int, upper: int, lower: int = 0) -> Rule:
        return Rule(
            name,
            lambda measures: sum(range(cost * 20_000)) > 0
            and lower <= int(measures.text) < upper,
        )

    rules = [
        make_rule("idle", 1, 0),
        make_rule("thorough", 20, 90),
        make_rule("shadowed", 3, 45),
    ]
    rules += [make_rule("quick", 1, 50), make_rule("tail", 1, 100, 90)]
    steps = plan_cascade(make_documents_df(spark, map(str, range(100))), rules)
    expected = [
        ("quick", 100, 50),
        ("tail", 50, 10),
        ("thorough", 40, 40),
        ("idle", 0, 0),
        ("shadowed", 0, 0),
    ]
    assert [
        (step.rule.name, step.n_reached, step.n_rejected) for step in steps
    ] == expected


def test_rule_evaluation_short_circuits_on_rejection(spark):
    calls = spark.sparkContext.accumulator(0)
    rules = [
        Rule("counted", lambda _: bool(calls.add(1))),
        Rule("always", lambda _: True),
    ]
    result = apply_quality_rules(make_documents_df(spark, ["text"] * 30), rules)
    planning_calls = calls.value
    assert {row.rejected_by for row in result.collect()} == {
        "always"
    } and calls.value == planning_calls


def test_default_rules_agree_with_the_sample_labels(spark):
    docs, labels = (
        read_table(spark, str(sample_data_dir("sf0.01")), name)
        for name in ("documents", "labels")
    )
    result = (
        apply_quality_rules(docs, measures=["n_words"])
        .where("n_words >= 20")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        result.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.02
