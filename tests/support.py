"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.session import build_session
from tallymill.sources.tables import SCHEMAS

# Exercise large-data code paths on small inputs: no broadcast joins, many tasks, small batches.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def start_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(
        "tallymill-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(checkpoint_dir),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples; `schema` is a DDL string or a table name in `SCHEMAS`."""
    schema = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(arrow_table(rows, schema), schema)


def make_corpus_df(texts: Mapping[str, str | None]) -> DataFrame:
    """Create a `corpus_lines` DataFrame from files given as `{"folder/name": "line\\nline"}`."""
    lines = [
        (path.rpartition("/")[0], path.rpartition("/")[2], line)
        for path, text in texts.items()
        for line in ([None] if text is None else text.split("\n"))
    ]
    return frame(
        [(line_id, *line) for line_id, line in enumerate(lines, 1)], "corpus_lines"
    )


def make_words_df(*words: str | None) -> DataFrame:
    return frame([(word,) for word in words], "word string")


def rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def write_files(root: Path, contents: Mapping[str, str | bytes]) -> Path:
    for name, content in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return root


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in `folder`, in file name order."""
    text = b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(statement: str, folder: str | Path, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in `folder` and any `extra_tables`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.register(name, pq.read_table(path))
    for name, table in extra_tables.items():
        connection.register(name, table)
    return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order; float tolerance is 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in exact_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"got {actual_row}, expected {expected_row}")
