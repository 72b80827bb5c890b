"""Hot key detection and salting for joins and aggregations on skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.frames import null_safe_join, key_hash, create_small_df
from flatlake.storage import materialize

ROWS_PER_PIECE = 25_000

# Maximum salt buckets per key for each shuffle partition. More would not improve the balance.
SPLITS_PER_PARTITION = 16

# Maximum number of hot keys to broadcast. The rest are looked up with a regular join.
MAX_HOT_KEYS = 10_000

# Sampling about this many rows per salt bucket estimates a hot key's size to within 10%.
SAMPLES_PER_SPLIT = 100

# Maximum number of rows from one group that a task may hold in memory.
SMALL_GROUP_ROWS = 100_000

BROADCAST_BYTES = 32 * 2**20


class HotKeys:
    """Detect keys with more than ``rows_per_piece`` rows and choose the number of salt buckets for each.

    Key sizes are estimated by sampling, like Spark's range boundaries, unless ``rows`` is already aggregated by key
    with a ``count`` column. Estimates only affect partitioning, never results. The largest ``MAX_HOT_KEYS`` keys
    are broadcast as (key hash, bucket count) pairs, and any others are kept in a DataFrame.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_piece: int | None = None,
        count: str | None = None,
    ):
        rows_per_piece = rows_per_piece or ROWS_PER_PIECE
        if count is None:
            fraction = min(SAMPLES_PER_SPLIT / rows_per_piece, 1.0)
            sample = rows.select(*keys).sample(fraction, seed=0)
            key_sizes = sample.groupBy(key_hash(keys)).agg(
                (F.count("*") / fraction).alias("size")
            )
        else:
            large_groups = rows.filter(F.col(count) > rows_per_piece)
            key_sizes = large_groups.groupBy(key_hash(keys)).agg(
                F.sum(count).alias("size")
            )
        max_buckets = SPLITS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = F.least(
            F.ceil(F.col("size") / rows_per_piece), F.lit(max_buckets)
        ).alias("_pieces")
        hot_keys = key_sizes.select("_hash", n_buckets).filter(F.col("_pieces") > 1)
        self.keys = list(keys)
        self._heaviest = (
            hot_keys.orderBy(F.desc("_pieces")).limit(MAX_HOT_KEYS).collect()
        )
        self._all = (
            materialize(hot_keys) if len(self._heaviest) == MAX_HOT_KEYS else None
        )

    def __bool__(self) -> bool:
        return bool(self._heaviest)

    def __len__(self) -> int:
        return len(self._heaviest) if self._all is None else self._all.count()

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._with_pieces(rows).filter(F.col("_pieces") > 1).drop("_pieces")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self._with_pieces(rows).filter(F.col("_pieces") == 1).drop("_pieces")

    def split(self, rows: DataFrame, spread_by: str | Column) -> DataFrame:
        """Assign each row to one of its key's salt buckets (``_piece``) by hashing ``spread_by``."""
        salt = F.pmod(F.xxhash64(spread_by), "_pieces")
        return self._with_pieces(rows).withColumn("_piece", salt).drop("_pieces")

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets (``_piece``)."""
        salt = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        return self._with_pieces(rows).withColumn("_piece", salt).drop("_pieces")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: str | Column,
        how: str,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, salting these hot keys. See ``salted_join``."""
        if not self:
            return null_safe_join(rows, lookup, self.keys, how, n_tasks)
        joined = null_safe_join(
            self.split(rows, spread_by),
            self.repeat(lookup),
            [*self.keys, "_piece"],
            how,
            n_tasks,
        )
        return joined.drop("_piece")

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        top_keys = create_small_df(
            rows.sparkSession, self._heaviest, "_hash bigint, _pieces bigint"
        )
        annotated = rows.select("*", key_hash(self.keys)).join(
            F.broadcast(top_keys), "_hash", "left"
        )
        if self._all is not None:
            # Salt this join too, to avoid skew. No remaining key needs more salts than the smallest broadcast key.
            n_salts = F.lit(self._heaviest[-1]["_pieces"])
            salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_lane")
            annotated = (
                annotated.withColumn(
                    "_lane",
                    F.pmod(F.spark_partition_id(), F.coalesce("_pieces", n_salts)),
                )
                .join(
                    self._all.select("_hash", salts, F.col("_pieces").alias("_all")),
                    ["_hash", "_lane"],
                    "left",
                )
                .withColumn("_pieces", F.coalesce("_pieces", "_all"))
                .drop("_lane", "_all")
            )
        return annotated.drop("_hash").fillna({"_pieces": 1})


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    rows_per_piece: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key but grows with the data.

    Hot keys are salted by ``spread_by``, and only their lookup rows are replicated, once per salt bucket.
    ``how`` is "inner" or "left". The join is null-safe: null keys match each other.
    """
    return HotKeys(rows, keys, rows_per_piece).join(rows, lookup, spread_by, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    rows_per_piece: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that is usually, but not always, small enough to broadcast.

    The lookup is materialized and its size estimated. If it fits in ``BROADCAST_BYTES``, it is broadcast
    to avoid shuffling ``rows``. Otherwise, this falls back to ``salted_join``.
    """
    materialized_lookup = materialize(lookup)
    if fits_broadcast(materialized_lookup):
        return null_safe_join(rows, F.broadcast(materialized_lookup), keys, how)
    return salted_join(rows, materialized_lookup, keys, spread_by, how, rows_per_piece)


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply one of two equivalent transformations to each group, based on its size, and union the results.

    ``small`` may hold a group in memory. ``large`` must work for groups of any size.
    """
    hot_keys = HotKeys(rows, keys, SMALL_GROUP_ROWS)
    if not hot_keys:
        return small(rows)
    return small(hot_keys.others(rows)).unionByName(large(hot_keys.only(rows)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the rows' size as strings, plus hash table overhead, fits in ``BROADCAST_BYTES``."""
    row_bytes = (
        F.octet_length(F.struct("*").cast("string")) + 64 + 16 * len(rows.columns)
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
