"""Checkpointing with observed row counts, and size- and skew-aware joins that use them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lumatile.session import get_shared_folder, new_work_folder

BROADCAST_BYTES_CONF_KEY = "spark.lumatile.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
HASH_ENTRY_BYTES = 24
# A join key with more rows than this is considered hot and is spread across several tasks.
HOT_KEY_ROWS = 1 << 20
DEFAULT_SALT_BUCKETS = 32
# Number of hash buckets in which rows are counted to detect hot keys.
LOAD_BUCKETS = 1 << 16
# A Bloom filter uses at most one 64-bit word per this many bytes of the broadcast limit.
BLOOM_WORD_BYTES = 128
# One row may hold a whole image, so the writer must check the page size from the first row on.
# A reader decodes a row group of such rows all at once, so row groups are kept small.
WRITE_OPTIONS = {"parquet.page.size.row.check.min": 1, "parquet.block.size": 32 << 20}


@dataclass(frozen=True)
class StagedTable:
    """A checkpointed table with the row count and metrics observed while it was written."""

    table: DataFrame
    rows: int
    metrics: dict

    def side(self) -> DataFrame:
        """Return the table with a broadcast hint if it fits, or a sort-merge hint otherwise."""
        return broadcast_if_small(self.table, self.rows)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, so that reads of wide rows can use column pruning."""
    path = new_work_folder(df.sparkSession, name)
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, **metrics: Column) -> StagedTable:
    """Checkpoint a DataFrame, collecting its row count and any other metrics in the same pass."""
    return _materialize_with_metrics(df, checkpoint, metrics)


def stage_with_fresh_stats(df: DataFrame, name: str, **metrics: Column) -> StagedTable:
    """Like `stage`, but reset the size statistics, for use in iterative self-joins.

    A checkpoint inherits Spark's size estimate, and each join multiplies the estimates. In a loop
    the number of digits grows exponentially, until planning takes longer than execution. A scratch
    table's estimate is based only on its file sizes.
    """
    return _materialize_with_metrics(
        df, lambda observed_df: scratch_table(observed_df, name), metrics
    )


def _materialize_with_metrics(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame], metrics: dict
) -> StagedTable:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(df.observe(observation, count("*").alias("rows"), *metric_cols))
    observed = dict(observation.get)
    return StagedTable(table, observed.pop("rows"), observed)


def broadcast_if_small(
    df: DataFrame, max_rows: int, max_entries: float = inf
) -> DataFrame:
    """Hint a broadcast join if `max_rows` rows are guaranteed to fit, else a sort-merge join.

    Arrays and strings are treated as unbounded unless the caller passes `max_entries`.

    Spark's own estimate is based on file sizes, which is misleading when a few narrow columns are
    stored with huge arrays. Adaptive execution corrects it, but only after shuffling the arrays.
    """
    return df.hint(
        "broadcast" if _fits_broadcast(df, max_rows, max_entries) else "merge"
    )


def _fits_broadcast(df: DataFrame, max_rows: int, max_entries: float) -> bool:
    def max_bytes(data_type: DataType) -> float:
        if isinstance(data_type, StructType):
            return 8 + sum(max_bytes(field.dataType) for field in data_type)
        if isinstance(data_type, ArrayType):
            return 24 + max_entries * max_bytes(data_type.elementType)
        if isinstance(data_type, StringType | BinaryType):
            return 8 + 4 * max_entries
        return inf if isinstance(data_type, MapType) else 8

    return max(max_rows, 1) * (
        HASH_ENTRY_BYTES + max_bytes(df.schema)
    ) <= _get_broadcast_limit(df)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def bloom_prefilter(
    fact_df: DataFrame, side: DataFrame, max_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose integer keys are not in `side`, ahead of a shuffled inner join.

    Uses a blocked Bloom filter (Putze et al. 2007), which has no false negatives and stays within
    the broadcast limit for any number of keys. Filtering is skipped if `side` can be broadcast.
    """
    n_words = min(max_rows, _get_broadcast_limit(side) // BLOOM_WORD_BYTES)
    if n_words < 1 or _fits_broadcast(side, max_rows, inf):
        return fact_df
    key_hash = f"xxhash64({', '.join(f'bigint({key})' for key in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {n_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_df = side.groupBy(expr(f"{word_index} AS sieve_word")).agg(
        expr(f"bit_or({bit_mask}) AS sieve")
    )
    might_contain = expr(f"{word_index} = sieve_word AND (({bit_mask}) & ~sieve) = 0")
    return fact_df.join(bloom_df.hint("broadcast"), might_contain, "left_semi")


def aggregate_cells(
    cells: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(*keys).agg(...)` on high-cardinality keys that mostly have few, scattered rows.

    Map-side aggregation would spill and shuffle a wide buffer for nearly every row. Instead, raw
    rows are repartitioned by all keys but the last, which keeps neighbouring cells together and
    compresses well. Only hot partition keys are aggregated map-side, to avoid skewed tasks.
    """
    partition_keys = keys[:-1] or keys
    bucket = pmod(xxhash64(*partition_keys), lit(LOAD_BUCKETS))
    bucket_counts = cells.groupBy(bucket.alias("hot_bucket")).count()
    hot_buckets = stage(bucket_counts.where(col("count") > HOT_KEY_ROWS).drop("count"))

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggregates)

    def join_hot_buckets(how: str) -> DataFrame:
        return cells.join(
            hot_buckets.table.hint("broadcast"), bucket == col("hot_bucket"), how
        )

    if not hot_buckets.rows:
        return aggregate(cells.repartition(*partition_keys))
    return aggregate(join_hot_buckets("left_anti").repartition(*partition_keys)).union(
        aggregate(join_hot_buckets("left_semi"))
    )


def lookup(
    cells: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join cells to a lookup table from `broadcast_if_small` on several non-null integer keys.

    Spark probes a table with one long key about twice as fast as one with a composite key. The
    join key is therefore a hash of the keys, and a bitwise comparison rules out collisions.
    """
    side_keys = {key: f"side_{key}" for key in keys}
    same_hash = " = ".join(
        f"xxhash64({', '.join(f'bigint({name})' for name in names)})"
        for names in (keys, side_keys.values())
    )
    key_xor = " | ".join(f"({key} ^ {side_key})" for key, side_key in side_keys.items())
    join_condition = expr(f"{same_hash} AND ({key_xor}) = 0")
    return cells.join(side.withColumnsRenamed(side_keys), join_condition, how).drop(
        *side_keys.values()
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str] | str,
) -> DataFrame:
    """Run a many-to-one inner join, salting the keys to spread their rows across several tasks.

    Use this when `dim_df` is too large to broadcast. The salt is a hash of `salt_cols`. The number
    of salt buckets per key comes from the `ways` column if both tables have one, and is 32 if not.
    """
    n_buckets = col("ways") if "ways" in dim_df.columns else lit(DEFAULT_SALT_BUCKETS)
    salt_hash = xxhash64(*([salt_cols] if isinstance(salt_cols, str) else salt_cols))
    salted_df = fact_df.withColumn("salt", pmod(salt_hash, n_buckets)).drop("ways")
    replicated_df = dim_df.withColumn(
        "salt", explode(sequence(lit(0).cast("long"), n_buckets - 1))
    )
    return salted_df.join(
        replicated_df.drop("ways").hint("merge"), [*keys, "salt"]
    ).drop("salt")


def skew_aware_join(
    fact_df: DataFrame,
    staged_dim: StagedTable,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    max_entries: float = inf,
    join: Callable[
        [DataFrame, DataFrame, list[str]], DataFrame
    ] = lambda left, right, on: left.join(right, on),
) -> DataFrame:
    """Run a many-to-one inner join without sending all rows of a hot key to a single task.

    `staged_dim` must have a `load` column, an upper bound on the rows matching each key. If it
    fits, it is broadcast for `join`. Otherwise only hot keys are salted, in proportion to `load`.
    """
    dim_df, keys = staged_dim.table.drop("load"), list(keys)
    if _fits_broadcast(dim_df, staged_dim.rows, max_entries):
        return join(fact_df, dim_df.hint("broadcast"), keys)
    hot_df = staged_dim.table.where(col("load") > HOT_KEY_ROWS)
    by_hash = hot_df.groupBy(xxhash64(*keys).alias("hot_key"))
    hot_keys = stage(by_hash.agg(ceil(F.max("load") / HOT_KEY_ROWS).alias("ways")))
    if not hot_keys.rows:
        return join(fact_df, dim_df.hint("merge"), keys)

    def with_salt_bucket_count(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("hot_key", xxhash64(*keys)).join(
            hot_keys.side(), "hot_key", "left"
        )
        return joined_df.drop("hot_key").fillna(1, ["ways"])

    return salted_join(
        with_salt_bucket_count(fact_df), with_salt_bucket_count(dim_df), keys, salt_cols
    )
