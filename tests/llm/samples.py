"""Small synthetic test corpora, with texts generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": ["th", "ing", "er", "and", "ou", "st"],
    "de": ["sch", "ein", "ü", "ung", "ß", "ge"],
    "ru": ["да", "ов", "ст", "ни", "по", "ый"],
}
# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "row key size part slot shard draw repeats target id digest checksum owner spans kept count "
    "score lang_pred words perplexity labels label links tokens copy start length pool _salt a.b"
).split()


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with nulls in each column, empty and blank texts, and duplicate rows and ids."""
    duplicate_row = (
        first_id + 5,
        "twice the same row, with more than five words",
        "en",
        "odd",
    )
    return [
        (first_id, None, "en", "odd"),
        (first_id + 1, "", "en", "odd"),
        (first_id + 2, " \t\r\n\v\f ", "en", "blank"),
        (
            first_id + 3,
            "no\N{NO-BREAK SPACE}language \0 here \N{GRINNING FACE}",
            None,
            "odd",
        ),
        (first_id + 4, "no source", "en", None),
        duplicate_row,
        duplicate_row,
        (first_id + 5, "another text under that id", "en", "odd"),
        (None, "no id at all", "en", "odd"),
        (-7, "a negative id", "en", "odd"),
    ]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in `CLASHING_NAMES`."""
    return frame(rows, DOCUMENTS).withColumns(
        {name: F.lit("mine") for name in CLASHING_NAMES}
    )
