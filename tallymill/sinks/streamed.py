"""Write text files in chunks from tasks, since Spark's writer needs each full line in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallymill.filesystem import Location, PathLike
from tallymill.plans.tasks import pickle_module_by_value
from tallymill.sinks.destinations import SUCCESS_MARKER
from tallymill.sources.storage import Batches, write_file_atomically, read_parts

pickle_module_by_value(__name__)

BatchSerializer = Callable[[Batches], Iterable[bytes]]

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())


def write_streamed(df: DataFrame, content: BatchSerializer, path: PathLike) -> None:
    """Overwrite `path` with one part file per partition, serialized by `content`.

    The caller must validate `path` first.
    """
    spark = df.sparkSession
    if Location(spark, path).exists():
        # Overwriting with an empty partitioned table clears the output without creating any files.
        empty_writer = (
            spark.range(0)
            .selectExpr("id", "'' AS line")
            .write.options(**_NO_SUCCESS_MARKER_OPTIONS)
        )
        empty_writer.save(
            str(path), "text", "overwrite", "id", partitionOverwriteMode="static"
        )
    write_partition = partial(_write_part, str(Location(spark, path)), content)
    df.mapInArrow(write_partition, "written boolean").write.format("noop").mode(
        "append"
    ).save()
    Location(spark, f"{path}/{SUCCESS_MARKER}").publish_text("")


def joined_by_key(pieces: Batches) -> Iterator[bytes]:
    """Stream sorted `(key, text)` rows as `key<TAB>text` lines, concatenating the text per key."""
    last_key = None
    for keys, texts in (batch.columns for batch in pieces if len(batch)):
        lagged_keys = pa.concat_arrays([pa.array([last_key], keys.type), keys[:-1]])
        key_prefixes = pc.binary_join_element_wise("\n", keys, "\t", "")
        row_prefixes = pc.if_else(
            pc.equal(keys, lagged_keys).fill_null(False), "", key_prefixes
        )
        texts = pc.binary_join_element_wise(row_prefixes, texts, "").cast(
            pa.large_binary()
        )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(texts)], texts), _EMPTY_BYTES
        )
        yield joined[0].as_buffer()[last_key is None :]
        last_key = keys[-1].as_py()
    if last_key is not None:
        yield b"\n"


def parts_of(folder: str, triggers: Batches) -> Iterator[bytes]:
    """Stream the concatenated part files in `folder`. Expects a single-row trigger partition."""
    for _ in triggers:
        yield from read_parts(folder)


def _write_part(root: str, content: BatchSerializer, batches: Batches) -> Batches:
    chunks = iter(content(batches))
    partition_id = TaskContext.get().partitionId()
    if len(first_chunk := next(chunks, b"")) or partition_id == 0:
        write_file_atomically(
            root, f"part-{partition_id:05d}.txt", chain([first_chunk], chunks)
        )
    return iter(())
