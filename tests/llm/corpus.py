"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support.spark import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "x",
    "x",
    "Ünïcödé ΣΑΣ İstanbul straße ǅ ﬁ K",
    "e\u0301 a\u0323\u0307 \u1100\u1161\u11a8 \u0301alone",
    "日本語のテキスト 🙂👩‍👩‍👧 𝔘𝔫𝔦",
    "no\u00a0break\u2003wide\u0085next\u2028line \x1c\x1f \x00 zero",
    "it's I'LL 'd don't  12345 3.14,15 a,b.c;d",
    "trailing spaces   \n  \n\n leading \r\nwindows\r\n",
]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(
        n_partitions
    )


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    return "w" + str(word_id).translate(str.maketrans("0123456789", "aeioubdklm"))


def make_near_duplicate(
    rng: random.Random, text: str, n_edits: int, vocab_size: int = 5000
) -> str:
    """Return a near-duplicate of the text by randomly replacing, deleting or inserting words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            make_word(rng.randrange(vocab_size))
        ] * rng.randrange(2)
    return " ".join(words)


def collect_sorted(df: DataFrame, column: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[column])
