"""User-defined aggregates with map-side combining and tree aggregation.

Spark's grouped Python functions send every row of a group to one task. Here each task first
aggregates its local rows, so the shuffle carries one partial state per task and group. A group
with many partial states is then merged by several tasks, one tree level at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import Any

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, struct, to_json, xxhash64

from lumatile.operators.arrow import (
    GEOMETRY_COLUMNS,
    ROW_OVERHEAD_BYTES,
    map_groups,
    map_partitions,
    output_schema,
)
from lumatile.operators.staging import stage
from lumatile.operators.tiles import COMBINE_GROUPS, Grid, cut_tiles, plane_ddl

# Maximum bytes of partial states that a task buffers before flushing them to the shuffle.
COMBINE_BYTES = 128 << 20
# COMBINE_BYTES is meant for a few large states. Above COMBINE_GROUPS groups, flush at this size.
MAX_BUFFERED_STATE_BYTES = 16 << 20
# Approximate maximum number of states or rows of one group that a single task processes.
FAN_IN = 512


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate whose result must not depend on partitioning or row order.

    `start()` creates an empty state, `update(state, row)` adds a row to it and `merge(a, b)`
    combines two states, either of which may be empty. Both return the new state and may mutate
    their first argument. `finish(state)` returns a tuple matching the DDL schema `returns`.

    A row is a named tuple, as described in `operators.arrow`. A state is any picklable object.
    It is only passed between the tasks of a job and should not be used as a storage format.
    """

    start: Callable[[], Any]
    update: Callable[[Any, tuple], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    returns: str

    def state_of(self, rows: Iterable[tuple]) -> Any:
        return reduce(self.update, rows, self.start())

    def merged(self, pickled_states: Iterable[bytes]) -> Any:
        return reduce(self.merge, map(cloudpickle.loads, pickled_states), self.start())


def aggregate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregate,
    most_rows: int | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return one row per group with its keys and aggregate columns. Null keys are grouped too.

    `most_rows` is an upper bound on the group size and only determines the depth of the
    aggregation tree. If it is omitted, the rows per key are counted first.
    """
    if fan_in < 2:
        raise ValueError("a tree needs a fan-in of at least 2")
    num_branches = _max_group_size(rows, keys) if most_rows is None else most_rows

    def merge_states(finish, state_rows):
        first_row = next(state_rows)
        state = aggregate.merged(
            row.state_bytes for row in chain([first_row], state_rows)
        )
        yield *first_row[: len(keys)], *finish(state)

    states = _compute_partial_states(rows, keys, aggregate)
    key_ddl = plane_ddl(rows, keys)
    merge_and_serialize = partial(
        merge_states, lambda state: [cloudpickle.dumps(state)]
    )
    while (num_branches := -(-num_branches // fan_in)) > 1:
        bucketed = states.withColumn("state_branch", col("state_branch") % num_branches)
        returns = ", ".join(filter(None, [key_ddl, "state_bytes binary"]))
        merged = map_groups(
            bucketed, ["state_key", "state_branch"], merge_and_serialize, returns
        )
        states = merged.select(*states.columns)
    returns = ", ".join(filter(None, [key_ddl, aggregate.returns]))
    result = map_groups(
        states, ["state_key"], partial(merge_states, aggregate.finish), returns
    )
    return result.drop("state_key")


def aggregate_images(
    images: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregate,
    grid: Grid,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Split whole images into the tiles of a grid and aggregate them by key and tile.

    The aggregate receives tiles, so its state stays small regardless of image size, and the work
    for each key is also parallelized spatially. Returns one row per key and tile.
    """
    tiles = cut_tiles(images, grid)
    most_rows = _max_group_size(images, keys)
    return aggregate_groups(
        tiles, [*keys, *GEOMETRY_COLUMNS], aggregate, most_rows, fan_in
    )


def map_groups_with_summary(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[tuple, Iterable[tuple]], Iterable[tuple]],
    returns: str,
    hot_key_splits: DataFrame,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Call `kernel(summary, rows)` with each group's rows and its single row from `summaries`.

    A join would copy the summary, which may be a whole tile, into every row. Instead it is sent
    once to each split of its group; `compute_hot_key_splits` provides the number of splits. The
    output has the key columns followed by the values that the kernel yields.
    """

    def with_split_count(df: DataFrame) -> DataFrame:
        return df.join(hot_key_splits, list(keys), "left").fillna(1, ["ways"])

    def process_group(group):
        if (summary := next(group)).is_member is None:
            yield from kernel(summary, group)

    salt = pmod(xxhash64(*salt_columns), col("ways"))
    salted_rows = with_split_count(rows).withColumns(
        {"share": salt, "is_member": lit(True)}
    )
    replicated = with_split_count(summaries).selectExpr(
        "*", "explode(sequence(0L, ways - 1)) AS share"
    )
    combined = salted_rows.unionByName(replicated, allowMissingColumns=True).drop(
        "ways"
    )
    return map_groups(
        combined, [*keys, "share"], process_group, returns, ["is_member"]
    ).drop("share")


def compute_hot_key_splits(
    key_counts: DataFrame, fan_in: int = FAN_IN
) -> tuple[DataFrame, int]:
    """Given integer keys and their `count`, return splits per hot key (`ways`) and the max count."""
    hot_keys = stage(key_counts.where(col("count") > fan_in), most=F.max("count"))
    splits = (
        hot_keys.side().withColumn("ways", ceil(col("count") / fan_in)).drop("count")
    )
    return splits, hot_keys.metrics["most"] or fan_in


def _max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    sizes = rows.groupBy(struct(*keys) if keys else lit(None)).agg(
        count("*").alias("n")
    )
    return sizes.agg(F.max("n")).first()[0] or 0


@dataclass
class _GroupBuffer:
    keys: tuple
    state: Any
    n_rows: int = 0
    n_bytes: int = 0


def _compute_partial_states(
    rows: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Return partial states with their keys, also JSON-encoded so any key type can be compared."""
    key_indices = [rows.columns.index(key) for key in keys]
    max_bytes = COMBINE_BYTES

    def combine(partition):
        groups, buffered_bytes, branch = {}, 0, TaskContext.get().partitionId()

        def emit_states():
            for key, group in groups.items():
                yield *group.keys, key, branch, cloudpickle.dumps(group.state)

        for row in partition:
            if (group := groups.get(row.state_key)) is None:
                group = _GroupBuffer(
                    tuple(row[i] for i in key_indices), aggregate.start()
                )
                groups[row.state_key] = group
            group.state, group.n_rows = (
                aggregate.update(group.state, row),
                group.n_rows + 1,
            )
            # A state may grow as rows are added, so re-estimate its size when the row count doubles.
            if group.n_rows.bit_count() == 1:
                n_bytes = ROW_OVERHEAD_BYTES + len(cloudpickle.dumps(group.state))
                buffered_bytes, group.n_bytes = (
                    buffered_bytes + n_bytes - group.n_bytes,
                    n_bytes,
                )
            if buffered_bytes > max_bytes or (
                buffered_bytes > MAX_BUFFERED_STATE_BYTES
                and len(groups) > COMBINE_GROUPS
            ):
                yield from emit_states()
                groups, buffered_bytes, branch = {}, 0, branch + 1
        yield from emit_states()

    micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{micros_format}XXX",
        "timestampNTZFormat": micros_format,
    }
    keyed = rows.withColumn("state_key", to_json(struct(*keys), json_options))
    schema = output_schema(
        keyed, [*keys, "state_key"], "state_branch int, state_bytes binary"
    )
    return map_partitions(keyed, combine, schema)
