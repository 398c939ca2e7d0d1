"""Maintenance jobs for archives, stored topics and dead letters."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from rowtide.functions.changes import is_valid, row_image
from rowtide.operators.dead_letters import STILL_DEAD, summarize_dead_letters
from rowtide.operators.parsing import parse_messages
from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.operators.retention import (
    filter_retained_dead_letters,
    filter_retained_messages,
)
from rowtide.operators.stacking import union_tables, union_with_label
from rowtide.plans.running import build_backlog_ingest, resolve_work_dir
from rowtide.plans.shop import (
    CUSTOMERS,
    PRODUCTS,
    RETENTION_REFERENCE_TIME,
    TABLES,
    envelope_source,
    read_raw_messages,
    read_table,
)
from rowtide.sinks.archive import Archive, event_date
from rowtide.sinks.archive_upkeep import redact_deleted_rows
from rowtide.sinks.dead_letters import DEAD_LETTERS, DeadLetterLog, replay
from rowtide.sinks.lake import ARCHIVE, STATE
from rowtide.sinks.messages import write_topics
from rowtide.sinks.state import StateTable
from rowtide.storage import create_scratch_folder, scratch_scope, write_table


def archive_daily_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first: date = date(2024, 12, 30),
    last: date = date(2025, 1, 2),
) -> DataFrame:
    """Update the archives, then count events and transactions per table, day and operation in a date range.

    Changes are counted by capture date, even if they arrive late. Only partitions in the range are read.
    """
    ingest = build_backlog_ingest(
        envelope_source(data_dir),
        TABLES,
        resolve_work_dir(spark, work_dir),
        outputs=[ARCHIVE],
    ).run()
    events = union_with_label(
        {
            name: archive.read_dates(first, last)
            for name, archive in ingest.archives.items()
        },
        "table_name",
    )
    return events.groupBy(
        "table_name", event_date().alias("event_date"), "op_label"
    ).agg(
        count("*").alias("n_events"),
        count_distinct("src_tx_id").alias("n_transactions"),
    )


def rebuild_state_from_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the products state table from its archive, backfilling the undeclared ``weight_grams`` column.

    The archive stores each raw payload, so a column can be added long after the broker has expired the messages.
    """
    work_location = resolve_work_dir(spark, work_dir)
    ingest = build_backlog_ingest(
        envelope_source(data_dir), [PRODUCTS], work_location, outputs=[ARCHIVE]
    ).run()
    rebuilt_state = StateTable(
        work_location / f"{STATE}/{PRODUCTS.name}", PRODUCTS.widened(weight_grams="int")
    )
    rebuilt_state.merge(ingest.archives[PRODUCTS.name].events(rebuilt_state.table))
    return rebuilt_state.read()


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a customers archive with the payload redacted from every message that references a deleted customer.

    The unredacted source archive is built in a scratch folder and removed afterwards.
    """
    redacted_archive = Archive(
        resolve_work_dir(spark, work_dir) / f"{ARCHIVE}/{CUSTOMERS.name}"
    )
    with scratch_scope():
        scratch_folder = create_scratch_folder(spark, "unerased")
        ingest = build_backlog_ingest(
            envelope_source(data_dir), [CUSTOMERS], scratch_folder, outputs=[ARCHIVE]
        ).run()
        redact_deleted_rows(
            ingest.archives[CUSTOMERS.name], redacted_archive, CUSTOMERS
        )
    is_erased = isnull("raw_value").alias("erased")
    return redacted_archive.read().select(
        "partition", "offset", "cdc_op", "src_lsn", is_erased, "raw_value"
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = RETENTION_REFERENCE_TIME,
) -> DataFrame:
    """Write the stored messages still within their topic's retention period, and list them with their sizes.

    Retention periods come from ``topic_settings``. A message's age is measured from its arrival at the broker.
    """
    retained_df = filter_retained_messages(
        read_raw_messages(spark, data_dir),
        read_table(spark, data_dir, "topic_settings"),
        now,
    )
    return write_topics(
        retained_df, resolve_work_dir(spark, work_dir) / "topics"
    ).select(
        *POSITION_COLUMNS,
        col("timestamp").alias("kafka_ts"),
        octet_length("value").cast("long").alias("value_bytes"),
    )


def quarantine_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate a backlog, quarantine invalid messages with their failure reason, and return each message's result.

    Both outputs are written in one pass, as the partitions ``verdict=accepted`` and ``verdict=quarantined``.
    """
    change = struct("cdc_op", "cdc_ts_ms", "src_lsn", "src_tx_id", "before", "after")
    validated_df = parse_messages(envelope_source(data_dir).read(spark), TABLES).select(
        *POSITION_COLUMNS,
        "kafka_ts",
        "failure_reason",
        when(~is_valid(), col("raw_value")).alias("raw_value"),
        when(is_valid(), change).alias("change"),
        when(is_valid(), "accepted").otherwise("quarantined").alias("verdict"),
    )
    key = row_image(
        col("change.cdc_op"), col("change.before.id"), col("change.after.id")
    )
    written_df = write_table(
        validated_df,
        resolve_work_dir(spark, work_dir) / "messages",
        partition_by=["verdict"],
    )
    is_accepted = col("verdict") == "accepted"
    return written_df.select(
        *POSITION_COLUMNS,
        is_accepted.alias("accepted"),
        "failure_reason",
        key.alias("id"),
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Revalidate stored dead letters and return the outcome for each message.

    Recovered changes go to ``recovered`` as events that a state table can merge; the rest go to a new log.
    """
    dead_letters = read_table(spark, data_dir, "stored_dead_letters")
    recovered_df, remaining_log = replay(
        dead_letters, TABLES, resolve_work_dir(spark, work_dir)
    )
    return union_tables(
        [
            recovered_df.select(
                *POSITION_COLUMNS, "outcome", "image.id", "cdc_op", "src_lsn"
            ),
            remaining_log.read().select(
                *POSITION_COLUMNS, lit(STILL_DEAD).alias("outcome")
            ),
        ]
    )


def expire_dead_letters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = RETENTION_REFERENCE_TIME,
) -> DataFrame:
    """Write the dead letters from the last 60 days to a new log and return its rows.

    Dead letters hold raw row data and would otherwise accumulate indefinitely. Age is measured from the failure time.
    """
    log = DeadLetterLog(resolve_work_dir(spark, work_dir) / DEAD_LETTERS)
    log.create(
        filter_retained_dead_letters(
            read_table(spark, data_dir, "stored_dead_letters"), now
        )
    )
    return log.read()


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed messages, and the tombstones among them, per day, topic and failure reason.

    Tombstones are expected after every delete. A rise in other failures suggests a schema change or a broken producer.
    """
    return summarize_dead_letters(read_table(spark, data_dir, "stored_dead_letters"))
