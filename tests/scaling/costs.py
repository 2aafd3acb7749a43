"""Helpers for collecting metrics from the Spark event log and generating a synthetic corpus."""

import json
import random
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice, product
from string import ascii_lowercase

from tests.support import make_corpus_df


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    shuffled_rows: int = 0
    most_rows_from_a_task: int = 0


@contextmanager
def recorded_costs(spark, folder):
    """Collect metrics for the Spark tasks that run inside the `with` block.

    The event log is written to `folder`, which must be empty. The yielded metrics are
    populated only when the block exits.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "costs").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            shuffle_records = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled_rows += shuffle_records
            metrics.most_rows_from_a_task = max(
                metrics.most_rows_from_a_task, shuffle_records
            )


def random_lines(num_docs, lines_per_doc, vocab_size):
    """Generate a corpus of documents named `0`, `1`, ... with twenty random words per line."""
    rng = random.Random(0)
    words = list(map("".join, islice(product(ascii_lowercase, repeat=3), vocab_size)))

    def generate_text():
        return "\n".join(
            " ".join(rng.choices(words, k=20)) for _ in range(lines_per_doc)
        )

    return make_corpus_df({f"f/{n}": generate_text() for n in range(num_docs)})
