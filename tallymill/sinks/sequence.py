"""Write word counts as SequenceFiles for downstream cluster jobs that read that format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.errors import CountOverflowError
from tallymill.filesystem import Location, PathLike
from tallymill.plans.lineage import materialize_with_stats
from tallymill.sinks.destinations import SUCCESS_MARKER, check_destination


def write_sequence_counts(counts: DataFrame, path: PathLike) -> None:
    """Write `(word, count)` as `Text` keys and `IntWritable` values to a new directory.

    Raises `CountOverflowError` before writing any output if a count overflows a 32-bit integer.
    """
    check_destination(counts.sparkSession, path, [], overwrite=False)
    overflow = F.when(
        F.col("count").try_cast("int").isNull(), F.struct("count", "word")
    )
    materialized = materialize_with_stats(
        counts.select("word", "count"), misfit=F.max(overflow)
    )
    if materialized.totals.misfit is not None:
        count, word = materialized.totals.misfit
        raise CountOverflowError(
            f"the count {count} of {word!r} is not a 32-bit integer"
        )
    if materialized.rows:
        materialized.frame.rdd.map(tuple).saveAsSequenceFile(str(path))
    else:
        # Spark infers the record types from the first row, so it cannot write an empty RDD.
        Location(counts.sparkSession, f"{path}/{SUCCESS_MARKER}").publish_text("")
