"""Convert raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the document columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from rowtide.llm.bpe import Bpe
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.lines import dedup_lines
from rowtide.llm.quality import apply_quality_rules
from rowtide.llm.queries import (
    TRAINING_TOKENIZER,
    read_documents,
    read_table,
    round_trip_digests,
)
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.llm.vocabulary import resolve_tokenizer_path
from rowtide.storage import create_scratch_folder, scratch_scope, write_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return _unpack_columns(apply_quality_rules(_pack_columns(docs)).where("kept"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    ``n_chars`` is recomputed when the text changes. Null and empty texts pass through unchanged.
    """
    is_changed = size("removed_lines") > 0
    deduped_df = dedup_lines(_pack_columns(docs)).where(
        ~is_changed | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("others.n_chars"))
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduped_df, docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, duplicate rows included."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null texts are kept."""
    flagged_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.where(~col("contaminated")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``packed_ids``, the token count, and digests of the ids and decoded text. Null is treated as empty."""
    return round_trip_digests(
        docs, Bpe(spark, resolve_tokenizer_path(TRAINING_TOKENIZER)), "packed_ids"
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to shared scratch space and deleted once the next stage completes.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), stage_dir / "rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data_dir).write.parquet(args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except the text in the ``others`` struct so that output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            "text" if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
