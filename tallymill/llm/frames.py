"""DataFrame helpers shared by the LLM operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.filesystem import PathLike
from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.llm.batches import Batches

ROW = "row"


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nest_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in the `row` struct and add `extra_cols`, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias(ROW), *(col.alias(name) for name, col in extra_cols.items())
    )


def unnest_columns(rows: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Undo `nest_columns` and append `result_cols`, replacing input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col(ROW)[name].alias(name) for name in input_cols), *result_cols
    )


def null_safe_key(column: ColumnOrName) -> Column:
    """Build a join key under which null matches null."""
    return F.struct(as_column(column).alias("value"))


def text_digest() -> Column:
    """Return the SHA-256 of `text`, truncated to 128 bits, as a join key; null is treated as empty.

    MD5 is unsuitable because collisions have been published and may appear in crawled data.
    """
    return F.unhex(F.left(F.sha2(F.coalesce("text", F.lit("")), 256), F.lit(32)))


def uniform_draw(seed: int, *columns: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and the column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `function` with `mapInArrow`, taking the output schema as an Arrow schema."""
    return rows.mapInArrow(function, from_arrow_schema(schema))
