"""Two-sided salting for many-to-many joins, to distribute skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, lit, pmod, sequence, xxhash64


def assign_tiles(
    probes: DataFrame,
    entries: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` salt column to both sides so that each probe and entry with equal keys share exactly one tile.

    ``skewed_keys`` holds the keys to salt and their bucket counts, ``probe_parts`` and ``entry_parts``.
    Each row is hashed on ``id_columns`` into one bucket on its own side and replicated once per bucket
    on the other side. Both outputs also include ``entry_parts``, the replication factor of a probe.
    """
    probe_parts, entry_parts = (
        coalesce(name, lit(1)).cast("long") for name in ("probe_parts", "entry_parts")
    )

    def hash_to_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64(*id_columns), n_buckets)

    def replicate_rows(
        df: DataFrame, first_tile: Column, n_replicas: Column, step: Column
    ) -> DataFrame:
        tiles = explode(
            sequence(first_tile, first_tile + (n_replicas - 1) * step, step)
        )
        with_bucket_counts = df.join(skewed_keys, list(keys), "left")
        return with_bucket_counts.select(
            *df.columns, entry_parts.alias("entry_parts"), tiles.alias("tile")
        )

    return (
        replicate_rows(
            probes,
            hash_to_bucket(probe_parts) * entry_parts,
            entry_parts,
            lit(1).cast("long"),
        ),
        replicate_rows(entries, hash_to_bucket(entry_parts), probe_parts, entry_parts),
    )
