"""Predefined queries that each apply one operator, with production settings, to a full table in a directory.

They return counts and digests instead of long texts, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    transform,
)

from rowtide.llm.bpe import Bpe
from rowtide.llm.columns import with_struct_fields
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.lines import dedup_lines
from rowtide.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, apply_quality_rules
from rowtide.llm.secret_scan import PATTERN_KINDS, scan_secrets
from rowtide.llm.sharding import assign_hilbert_shards
from rowtide.llm.simhash import find_near_duplicate_groups
from rowtide.llm.token_counts import count_tokens, split_sections
from rowtide.llm.url_filters import filter_urls, pattern_rule, site_rule
from rowtide.llm.vocabulary import resolve_tokenizer_path
from rowtide.operators.skew import rebalance_scan
from rowtide.storage import materialize

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
# URL patterns for gambling, adult, pharmacy and advertising sites, and for pages with no prose content.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^pills^",
    "^spam^",
    "^ads^",
    "/banner/*.gif^",
    "/wp-admin/",
    "/wp-login.php^",
    "/cart/*/checkout^",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the table is small enough to be scanned by one task."""
    return rebalance_scan(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    return round_trip_digests(
        _read_texts(spark, data_dir),
        Bpe(spark, resolve_tokenizer_path(TRAINING_TOKENIZER)),
    )


def round_trip_digests(docs: DataFrame, bpe: Bpe, *extra_columns: str) -> DataFrame:
    """Return each document's token count and BPE round-trip digests.

    ``extra_columns`` may include the digest inputs, ``packed_ids`` and ``decoded``.
    """
    return with_struct_fields(
        docs.select("doc_id", "text"), bpe.round_trip("text")
    ).select(
        "doc_id",
        (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its regex matches, and all spans formatted as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: str | Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (size("secrets") - size(filter_by_kind(*PATTERN_KINDS)))
        .cast("long")
        .alias("n_confirmed"),
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 40 shards of equal row count, clustered by language, source and size.

    ``grown_shard`` is null because changing the shard count recomputes the boundaries along the curve.
    """
    utf8 = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(utf8).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(utf8).alias("text_crc32"),
    )
    balance_by = "rows"
    dimensions = ["lang", "source", "size"]
    sharded = assign_hilbert_shards(
        materialize(doc_metadata),
        dimensions,
        N_SHARDS,
        balance_by,
        tie_breakers=["doc_id", "text_crc32"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit(balance_by).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
        "curve_index",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, the matching items, and the ``start:end`` spans."""
    spans = transform(
        "passages", lambda passage: concat_ws(":", passage["start"], passage["end"])
    )
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        array_join(spans, ",").alias("spans"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Site rules take precedence over blocked patterns; the default is ``allow``."""
    rules = [
        *SITE_RULES,
        *(pattern_rule("block", pattern) for pattern in BLOCKED_PATTERNS),
    ]
    return filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paragraph with its span, its token count and the document total, ``doc_tokens``.

    An empty document produces a single row with null paragraph fields.
    """
    bpe = Bpe(spark, resolve_tokenizer_path(COUNTING_TOKENIZER))
    counts = count_tokens(_read_texts(spark, data_dir), bpe, split_sections("text"))
    sections = posexplode_outer("sections").alias("section_no", "section")
    return counts.select(
        "doc_id", col("n_tokens").alias("doc_tokens"), sections
    ).select("doc_id", "doc_tokens", "section_no", "section.*")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, returning each document's remaining text and removed line numbers."""
    return dedup_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether they flag it as too short or repetitive, and the cascade result."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = apply_quality_rules(_read_texts(spark, data_dir), measures=measures)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
