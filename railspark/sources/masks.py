"""Filter out stored rows by position without shuffling the remaining rows.

Each mask is a bitmap with one bit per row in a block of a file. A table's masks take little more
than one bit per table row, regardless of how many rows are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from railspark.plans.checkpoints import pin_and_measure
from railspark.sources.stored_table import PART_COLUMN

WORD_BITS = 64
BLOCK_WORDS = 64
# At this limit, the masks take about 70 MB and cover 400 million rows.
MAX_BROADCAST_MASKS = 100_000

_BLOCK_INDEX_EXPR = f"_row DIV {WORD_BITS * BLOCK_WORDS}"
_WORD_INDEX_EXPR = f"int(_row DIV {WORD_BITS} % {BLOCK_WORDS})"
_BIT_MASK_EXPR = f"shiftleft(1L, int(_row % {WORD_BITS}))"


class RowBitmaps:
    """A materialized set of rows, identified by `PART_COLUMN` and `ROW_POSITION_COLUMNS`.

    `parts` lists the table parts that contain those rows.
    """

    def __init__(self, positions: DataFrame):
        dense_bitmap = transform(
            sequence(lit(0), lit(BLOCK_WORDS - 1)),
            lambda word_index: zeroifnull(try_element_at("words", word_index)),
        )
        self._masks, metrics = pin_and_measure(
            positions.withColumns(
                {"_block": expr(_BLOCK_INDEX_EXPR), "word": expr(_WORD_INDEX_EXPR)}
            )
            .groupBy(PART_COLUMN, "_file", "_block", "word")
            .agg(bit_or(expr(_BIT_MASK_EXPR)).alias("bits"))
            .groupBy(PART_COLUMN, "_file", "_block")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
            .select(
                PART_COLUMN,
                col("_file").alias("_masked"),
                "_block",
                dense_bitmap.alias("_mask"),
            ),
            masks=count("*"),
            parts=collect_set(PART_COLUMN),
        )
        self.parts: list[str] = metrics["parts"]
        self._strategy = (
            "broadcast" if metrics["masks"] <= MAX_BROADCAST_MASKS else "shuffle_hash"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose position (`ROW_POSITION_COLUMNS`) is not in the set."""
        is_set = expr(
            f"_file = _masked AND {_BLOCK_INDEX_EXPR} = _block AND (_mask[{_WORD_INDEX_EXPR}] & {_BIT_MASK_EXPR}) != 0"
        )
        return df.join(
            self._masks.drop(PART_COLUMN).hint(self._strategy), is_set, "left_anti"
        )
