"""Pure-Python reference implementations of the directory tree readers."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq


def stored_files(folder: str) -> dict[str, bytes]:
    columns = pq.read_table(Path(folder, "stored_files.parquet")).to_pydict()
    return dict(zip(columns["path"], columns["content"]))


def expected_texts(files: Mapping[str, bytes]) -> list[tuple[str, str, str]]:
    texts = []
    for path, content in files.items():
        segments = path.split("/")
        if any(segment[0] in "_." for segment in segments):
            continue
        try:
            content = gzip.decompress(content) if path.endswith(".gz") else content
        except (OSError, EOFError, zlib.error):
            continue
        texts.append((path, segments[-1], content.decode(errors="replace")))
    return sorted(texts)


def expected_lines(files: Mapping[str, bytes]) -> list[tuple[str, str, int, str]]:
    numbered_lines = []
    for path, doc, text in expected_texts(files):
        lines = re.split("\r\n|\r|\n", text.removeprefix("\N{BYTE ORDER MARK}"))
        lines = lines if lines[-1] else lines[:-1]
        numbered_lines += [
            (path, doc, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    return numbered_lines
