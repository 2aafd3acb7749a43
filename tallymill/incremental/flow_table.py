"""Load raw traffic logs into a typed table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import PathLike
from tallymill.functions.times import to_day
from tallymill.incremental.log_files import claim_new_lines
from tallymill.incremental.store import Store, Table
from tallymill.operators.logs import STANDARD_LAYOUT, LogLayout, parse_records
from tallymill.operators.validation import filter_invalid_rows, filter_valid_rows

RECORDS = Table(
    "records",
    "line_id bigint, event_time timestamp_ntz, phone string, device string, cell string, "
    "host string, up_flow bigint, down_flow bigint, status int, log_file string, day date",
    day_column="day",
)
QUARANTINE = Table(
    "rejected_lines", "log_file string, line_id bigint, line string, reason string"
)


def load_logs(
    lines: DataFrame, root: PathLike, layout: LogLayout = STANDARD_LAYOUT
) -> None:
    """Parse and append `(log_file, line)` rows from unprocessed files, quarantining invalid lines.

    Empty fields keep their positions. Rows without a parseable timestamp go to the null partition.
    """
    store = Store(lines.sparkSession, root)
    new_lines = claim_new_lines(store, RECORDS, lines)
    if new_lines is None:
        return
    parsed = parse_records(new_lines, layout)
    store.append(
        RECORDS,
        filter_valid_rows(parsed, lenient=True).withColumn("day", to_day("event_time")),
    )
    store.append(QUARANTINE, filter_invalid_rows(parsed))
    store.commit()


def read_records(spark: SparkSession, root: PathLike) -> DataFrame:
    return Store(spark, root).read(RECORDS)


def read_quarantine(spark: SparkSession, root: PathLike) -> DataFrame:
    return Store(spark, root).read(QUARANTINE)
