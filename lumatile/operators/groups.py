"""Join group aggregates back to their rows, using salting to spread hot keys across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lumatile.operators import staging

# The salts used by a group are stored as a bitmask in a single long.
NUM_SALTS = 64
# Above this many shuffle partitions, a hot group's salt buckets would leave most partitions idle.
WIDE_SHUFFLE_PARTITIONS = 4 * NUM_SALTS


@dataclass(frozen=True)
class SaltedGroups:
    """`rows` grouped by `keys`, with each group hashed into 64 salt buckets by `spread_by`.

    A summary records which buckets its group occupies and is replicated only to those. A hot
    group is therefore joined in 64 tasks, while a small group's summary needs few copies. With
    many shuffle partitions, group sizes are counted first, and the buckets of very large groups
    are subdivided in proportion to their row count.
    """

    rows: DataFrame
    keys: Sequence[str]
    spread_by: Sequence[str]

    def summary(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with its keys, aggregates and the `salts` bitmask for `join`."""
        salt_bit = call_function("shiftleft", lit(1).cast("long"), self._salt())
        agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.rows.groupBy(*self.keys).agg(
            bit_or(salt_bit).alias("salts"), *agg_columns
        )

    def join(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to their summary, or to any table that has its keys and `salts`."""
        salts = explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        replicated = (
            summary.withColumn("salt", salts)
            .where("getbit(salts, salt) = 1")
            .drop("salts")
        )
        salted_rows = self.rows.withColumn("salt", self._salt())
        if (
            int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            > WIDE_SHUFFLE_PARTITIONS
        ):
            salted_rows, replicated = self._split_again(salted_rows, replicated)
        return salted_rows.join(replicated, [*self.keys, "salt"], how).drop("salt")

    def with_totals(self, **aggregates: Column) -> DataFrame:
        """Add each group's aggregates to its rows. Rows with a null key are dropped."""
        return self.join(self.summary(**aggregates))

    def _split_again(
        self, salted_rows: DataFrame, replicated: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        key_hash = xxhash64(*self.keys)
        n_splits = ceil(count("*") / (NUM_SALTS * staging.HOT_KEY_ROWS)).alias(
            "n_splits"
        )
        split_counts = self.rows.groupBy(key_hash.alias("huge_key")).agg(n_splits)
        if not (hot_keys := staging.stage(split_counts.where("n_splits > 1"))).rows:
            return salted_rows, replicated

        def extend_salt(df: DataFrame, split: Column) -> DataFrame:
            joined = df.join(hot_keys.side(), key_hash == col("huge_key"), "left")
            with_split = joined.select(*df.columns, split.alias("split"))
            return with_split.withColumn(
                "salt", col("salt") + NUM_SALTS * col("split")
            ).drop("split")

        split_count = coalesce("n_splits", lit(1))
        row_split = pmod(F.hash(*self.spread_by), split_count)
        all_splits = sequence(lit(0), split_count - 1)
        return extend_salt(salted_rows, row_split), extend_salt(
            replicated, explode(all_splits)
        )

    def _salt(self) -> Column:
        return pmod(xxhash64(*self.spread_by), lit(NUM_SALTS)).cast("int")
