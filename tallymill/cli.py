"""Command-line interface: `python -m tallymill <command> ...`.

Exits with 0 on success, 1 on job failure and 2 on invalid arguments.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallymill.errors import TallymillError
from tallymill.jobs import files, index, named, stores, traffic, words
from tallymill.operators.logs import STANDARD_LAYOUT, LogLayout
from tallymill.session import build_session

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "word-count": words.word_count,
    "rank-words": words.rank_words,
    "propose-stop-words": words.propose_stop_words,
    "save-sequence-counts": words.save_sequence_counts,
    "rank-sequence-counts": words.rank_sequence_counts,
    "count-terms": index.count_terms,
    "inverted-index": index.inverted_index,
    "index-saved-counts": index.index_saved_counts,
    "index-folder": index.index_folder,
    "flow-summary": traffic.flow_summary,
    "validate-logs": traffic.validate_logs,
    "load-logs": stores.load_logs,
    "add-logs-to-totals": stores.add_logs_to_totals,
    "add-daily-records": stores.add_daily_records,
    "add-word-counts": stores.add_word_counts,
    "start-index": stores.start_index,
    "apply-index-changes": stores.apply_index_changes,
    "file-inventory": files.save_inventory,
    "copy-files": files.copy_files,
    "ingest-files": files.ingest_files,
    "export-table": files.export_table,
    "query": named.run_query,
    "stream": named.run_stream,
    "snapshot": named.save_snapshot,
}


def _layout(text: str) -> LogLayout:
    positions = dict(part.split("=") for part in text.split(","))
    unknown = positions.keys() - {field.name for field in fields(LogLayout)}
    if unknown:
        raise argparse.ArgumentTypeError(
            f"unknown fields: {', '.join(sorted(unknown))}"
        )
    return replace(
        STANDARD_LAYOUT, **{name: int(position) for name, position in positions.items()}
    )


# Flags and argparse settings for optional job parameters; defaults come from the job's signature.
_BOOLEAN_FLAG = argparse.BooleanOptionalAction
_OPTIONS = {
    "stop_files": (
        ["--stop-file", "-skip"],
        {
            "action": "append",
            "default": [],
            "help": "words to leave out, one per line; repeatable",
        },
    ),
    "min_count": (
        ["--min-count", "-greater"],
        {"type": int, "help": "lowest count to keep"},
    ),
    "single_file": (
        ["--single-file"],
        {"action": _BOOLEAN_FLAG, "help": "join the parts into one file"},
    ),
    "ordered": (
        ["--ordered"],
        {"action": _BOOLEAN_FLAG, "help": "sort the lines by key"},
    ),
    "lenient": (
        ["--lenient"],
        {"action": _BOOLEAN_FLAG, "help": "drop bad lines instead of failing"},
    ),
    "keep_empty": (
        ["--keep-empty"],
        {"action": _BOOLEAN_FLAG, "help": "leave empty fields in place"},
    ),
    "overwrite": (
        ["--overwrite"],
        {"action": _BOOLEAN_FLAG, "help": "replace an existing output"},
    ),
    "layout": (
        ["--layout"],
        {"type": _layout, "help": "field positions, as phone=1,up_flow=7"},
    ),
    "postings_per_line": (
        ["--postings-per-line"],
        {"type": int, "help": "continue longer lists on further lines"},
    ),
    "text": (["--text-column"], {"help": "the column to export"}),
    "every": (
        ["--every"],
        {"help": "trigger interval, as '1 minute'; default: stop when idle"},
    ),
    "max_batch_bytes": (
        ["--max-batch-bytes"],
        {"type": int, "help": "most input per batch"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job; required job parameters become positional."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Batch and streaming jobs."
    )
    parser.add_argument(
        "--master", help="Spark master; default: as set by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.split("\n")[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flags, kwargs = _OPTIONS[parameter.name]
                kwargs = {
                    "dest": parameter.name,
                    "default": parameter.default,
                    **kwargs,
                }
                subparser.add_argument(*flags, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        job(build_session(f"tallymill {job.__name__}", master), **args)
    except (
        TallymillError,
        PySparkException,
        Py4JJavaError,
        OSError,
        ValueError,
    ) as error:
        print(f"tallymill: {error}", file=sys.stderr)
        return 1
    return 0
