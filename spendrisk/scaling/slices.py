"""Cut long ordered sequences, such as the history of a very busy card, into slices of even size.

A sample only chooses where the cuts go. Every row lands in exactly one slice, and any choice of
cuts gives the same results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    from_json,
    get,
    lag,
    lit,
    pmod,
    rank,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from spendrisk.functions.numeric import flag
from spendrisk.scaling.limits import target_slice_rows, window_partition_count

SLICE = "_slice"
IN_TAIL = "_in_tail"
TASK = "_task"

# With this many sampled rows to a slice, slice sizes vary by about an eighth.
SAMPLES_PER_SLICE = 64
_SLICE_TO_TAIL_RATIO = 10

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def with_boundary_index(
    rows: DataFrame, name: str, marks: Sequence[str], *place: Column | str
) -> DataFrame:
    """Add ``name``, the number of ``marks`` at or before each row's ``place`` in a sort order.

    Marks ascend, and are JSON objects with at least the fields of ``place``. The search is binary,
    with one projection per step, which keeps it in generated code.
    """
    step_type = ArrayType(rows.select(*place).schema)
    rows = rows.withColumn(name, lit(0))
    for level in reversed(range(len(marks).bit_length())):
        midpoints = marks[2**level - 1 :: 2 ** (level + 1)]
        step = from_json(lit(f"[{','.join(midpoints)}]"), step_type, _JSON_OPTIONS)
        rows = rows.withColumn(
            name, col(name) * 2 + flag(get(step, name) <= struct(*place))
        )
    return rows


@dataclass(frozen=True)
class SlicePlan:
    """How a table's sequences are cut.

    ``marks`` come in pairs: where a slice's tail starts, and the cut that ends it. There are none
    if every sequence fits a task.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    partitions: int
    marks: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str | None,
        order: Sequence[str],
        tail_rows: int = 1,
        row_count: int | None = None,
    ) -> SlicePlan:
        """Each value of ``key`` is one sequence; without a key the whole table is.

        A tail is certain to hold ``tail_rows`` rows, because that many sampled rows lie in it. Rows
        that tie in ``order`` are never separated. A caller that knows the ``row_count`` saves a scan.
        """
        keys = (key,) if key else ()
        tail_rows = max(tail_rows, 1)
        places = rows.select(*keys, *order)
        total = places.count() if row_count is None else row_count
        partitions = window_partition_count(rows.sparkSession, total)
        size = max(target_slice_rows(rows.sparkSession, total), tail_rows + 1)
        if total <= size:
            return cls(keys, tuple(order), partitions)

        stride = min(max(SAMPLES_PER_SLICE, _SLICE_TO_TAIL_RATIO * tail_rows), size)
        in_order = Window.partitionBy(*keys).orderBy(*order)
        place = struct(*keys, *order)
        earlier = row_number().over(in_order) - 1
        marks = (
            places.sample(fraction=stride / size, seed=0)
            .withColumn("_repeat", row_number().over(in_order) > rank().over(in_order))
            .filter(~col("_repeat"))
            .select(
                array(lag(place, tail_rows).over(in_order), place).alias("pair"),
                earlier.alias("earlier"),
            )
            .filter((col("earlier") > 0) & (col("earlier") % stride == 0))
            .agg(sort_array(flatten(collect_list("pair"))).alias("marks"))
            .select(transform("marks", lambda mark: to_json(mark, _JSON_OPTIONS)))
        )
        return cls(keys, tuple(order), partitions, tuple(marks.first()[0]))

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``, which rises by one at each cut, and ``IN_TAIL``."""
        passed = col(SLICE)
        return with_boundary_index(
            rows, SLICE, self.marks, *self.keys, *self.order
        ).withColumns(
            {SLICE: shiftright(passed, 1), IN_TAIL: passed.bitwiseAND(1) == 1}
        )

    def deal(self, sliced: DataFrame) -> DataFrame:
        """Shuffle by ``TASK``. A sequence's slices go to the tasks in turn; hashing them would bunch some up."""
        first_task = F.hash(*self.keys).cast("long") if self.keys else lit(0)
        task = pmod(first_task + col(SLICE), self.partitions).cast("int")
        return sliced.withColumn(TASK, task).repartitionById(self.partitions, TASK)

    def with_reach(self, rows: DataFrame, name: str, distance: int) -> DataFrame:
        """Add ``name``, the last slice that starts at most ``distance`` later in the first sort column."""
        ahead = (col(self.order[0]) + distance).alias(self.order[0])
        return with_boundary_index(rows, name, self.marks[1::2], *self.keys, ahead)

    def is_cut(self, column: str) -> Column:
        """Whether a cut falls among the rows that share this row's value of a sort column."""
        return col(column).isin(
            list({json.loads(cut)[column] for cut in self.marks[1::2]})
        )
