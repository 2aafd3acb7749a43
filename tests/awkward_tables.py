"""Small edge-case tables with many ties, duplicates, nulls, boundary values and skewed keys.

All texts, phone numbers and corrupt files here are synthetic test data.
"""

from __future__ import annotations

import gzip
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallymill.sources.tables import SCHEMAS
from tests.support import arrow_table

WORDS = (
    "the the the the of of and a be king queen lord stone stone stone stone stone stones stoned "
    "store atone stane mountainside mountainside mountainsides mountanside river rivers rover "
    "The THE o'er [Exit] well-met 42 3.14 x_y café é 日本 ｚ 🌿 a-->b"
).split()
SEPARATORS = [" "] * 12 + ["  ", ", ", *"\t\f\v\xa0\N{LINE SEPARATOR}", "! ", "/", "\\"]
DOCS = [
    "a.txt",
    "A.txt",
    "b c.txt",
    "x-y.txt",
    "p+q %20 é.txt",
    "old-->new",
    "ｚ",
    "🌿",
    "k=v",
]
FOLDERS = ["lib", "lib/a", "lib/a/b", "Lib/a", "press/x y", "a=b/c", "7/x", "é%/x"]
COMMON_PHRASE = "to be or not to be that is the question whether tis nobler in the mind to suffer it"
PHONES = ["099"] * 7 + [f"{n:03}" for n in range(12)] + ["", " 001", "+1", "é", None]
NUMBERS = ["1", "20", "300", "0", "-1", "+5", "007", "3000000000"] * 4
BAD_NUMBERS = [
    "",
    " 12 ",
    "1.5",
    "1e3",
    "x",
    "9223372036854775808",
    "١٢",
    "+",
    "12\u0085",
    "5L",
]
BAD_TIMES = [None, datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 50)]
# Daylight saving time starts in New York on this date, skipping an hour.
START = datetime(2024, 3, 10)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(_TABLE_GENERATORS[name](rng), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table([], schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_line(rng: random.Random, max_words: int = 9) -> str | None:
    draw = rng.random()
    if draw < 0.1:
        return rng.choice([None, "", "  ", "42 !", "\t"])
    if draw < 0.2:
        return " ".join(
            COMMON_PHRASE.split()[rng.choice([0, 0, 3]) : rng.choice([6, 12, 30])]
        )
    words = rng.choices(WORDS, k=rng.randint(1, max_words))
    if rng.random() < 0.3:
        letters = list(rng.choice(["stone", "stones", "mountainside", "rivers"]))
        letters[rng.randrange(len(letters))] = rng.choice(["", "a", "ae"])
        words.append("".join(letters))
    return "".join(word + rng.choice(SEPARATORS) for word in words)


def _random_text(rng: random.Random) -> str:
    line_endings = ["\n", "\n", "\r\n", "\r", ""]
    return "".join(
        (_random_line(rng) or "") + rng.choice(line_endings)
        for _ in range(rng.randint(0, 4))
    )


def _random_file_location(rng: random.Random) -> tuple[str, str]:
    if rng.random() < 1 / 3:
        return "lib", "notes.txt"
    return rng.choice(FOLDERS), rng.choice([*DOCS, *[f"{rng.randrange(250)}.txt"] * 12])


def _corpus_lines(rng):
    line_ids = rng.sample(range(-70_000, 200_000), 1500)
    return [
        (line_id, *_random_file_location(rng), _random_line(rng))
        for line_id in line_ids
    ] + [(2**40, "z", "void", None)]


def _corpus_changes(rng):
    actions = ["put"] * 6 + ["delete", "delete", "PUT", "touch", None]
    changes = [
        (
            change_id,
            START
            + timedelta(days=rng.choice([0, 1, 2, 4, 5]), hours=rng.choice([0, 2, 23])),
            rng.choice(actions),
            rng.choice(FOLDERS[:4]),
            rng.choice([*DOCS, "notes.txt", "new.txt"]),
            rng.choice([None, _random_text(rng), _random_text(rng), _random_text(rng)]),
        )
        for change_id in range(90)
    ]
    return changes + rng.choices(changes, k=30)


def _documents(rng):
    texts = [None, *(_random_text(rng) for _ in range(50))]
    return [
        (n, rng.choice(texts), rng.choice(["web", "Web", "", None])) for n in range(80)
    ]


def _doc_genres(rng):
    doc_names = [*DOCS, "void", "missing", *(f"{n}.txt" for n in range(100))]
    return [
        (doc, rng.choice(["comedy", "tragedy", "", None]), rng.random() < 0.3)
        for doc in doc_names
    ]


def _stop_lists(rng):
    stop_lists = {
        "stopword.txt": ["the", "of", "the", "The", "be ", "", None, "o'er"],
        "extra.txt": ["and", "the", "[exit", "é", None],
    }
    return [
        (name, n, entry)
        for name in stop_lists
        for n, entry in enumerate(stop_lists[name], start=1)
    ]


def _search_requests(rng):
    terms = [
        None,
        "",
        "the",
        "king",
        "King!",
        "king king",
        "the the",
        "to be",
        "qq",
        "x",
        "stne",
    ]
    terms += [
        COMMON_PHRASE,
        *"mountainsid mountnside omuntainside ountainsidess mountais".split(),
    ]
    terms += [_random_line(rng, 2) for _ in range(30)]
    return [
        (n, text, rng.choice([None, None, "the", "queen", text]))
        for n, text in enumerate(terms)
    ]


def _stored_files(rng):
    bom = "\N{BYTE ORDER MARK}".encode()
    large_gzip = gzip.compress(rng.randbytes(100_000).hex("\n", 20).encode())
    files = {
        "top.txt": b"x\r\ny\rz\n\nw",
        "lib/empty.txt": b"",
        "lib/only-bom.txt": bom,
        "lib/bom.txt": bom + b"King\n" + bom + b"again\r",
        "lib/newline.txt": b"\n",
        "lib/invalid.txt": b"a\xff b\xe2\x82 c\xed\xa0\x80 d\xc0\xaf e\xf0\x9f\n\xe2",
        "lib/bom.txt.gz": gzip.compress(bom + b"one\r\ntwo\xff\x0bthree\r"),
        "lib/members.gz": gzip.compress(b"first\nsec") + gzip.compress(b"ond\n"),
        "lib/nothing.gz": gzip.compress(b""),
        "lib/cut.gz": large_gzip[:-5000],
        "lib/plain.gz": b"not packed at all\n",
        "lib/_hidden.txt": b"hidden",
        "lib/_part=1/inside.txt": b"hidden",
        "lib/.dot/inside.txt": b"hidden",
        "_top/inside.gz": gzip.compress(b"hidden"),
        "odd/[a]{b}*?.txt": b"brackets and stars",
    }
    for _ in range(60):
        name, content = "/".join(_random_file_location(rng)), _random_text(rng).encode()
        files |= (
            {name + ".gz": gzip.compress(content)}
            if rng.random() < 0.2
            else {name: content}
        )
    return [
        (path, START + timedelta(hours=len(path)), content)
        for path, content in files.items()
    ]


def _flow_log(rng):
    def make_line():
        if rng.random() < 0.05:
            return rng.choice([None, "", "\t\t\t", "time\tphone", "\t" * 12])
        epoch_ms = str(1_710_028_800_000 + rng.randrange(3 * 86_400_000))
        fields = [
            rng.choice([epoch_ms] * 12 + ["0", "9" * 13, "9" * 14, "-5", "x", ""]),
            rng.choice(PHONES) or "",
            *(
                rng.choice([value] * 7 + [""])
                for value in ("dev", "cell", "Host", "3", "4")
            ),
            *rng.choices(NUMBERS + BAD_NUMBERS, k=2),
            rng.choice(["200", "200", "404", "007", "20", "2000", ""]),
            "9",
        ]
        return "\t".join(fields[: rng.choice([8, 9, 10, 10, 10, 11])])

    return [(n * 3 - 50, f"gw {n // 70}.dat", make_line()) for n in range(700)]


def _flow_records(rng):
    def make_record(record_id):
        event_time = START + timedelta(
            days=rng.choice([-12, -11, -10, -9, -7, -6, -3, -1, 0, 0, 0, 0, 1]),
            minutes=15 * rng.randrange(-2, 16),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        delay_seconds = rng.choice(
            [0, 0, 0, 60, 1800, 7200, 7200.000001, -600, 3 * 86_400]
        )
        phone = rng.choice(PHONES)
        device = rng.choice([None, f"d{phone}", phone if phone == "003" else None])
        if phone in ("001", "002", "003", "004", "005", "") and rng.random() < 0.5:
            device = f"chain{int(phone or 6) + rng.choice([0, 1])}"
        flows = [None, -1, 0, 10, 10, 500, 250_000, 250_000] + [5 * 10**9] * (
            rng.random() < 0.03
        )
        return (
            record_id,
            event_time + timedelta(seconds=delay_seconds),
            rng.choice([event_time] * 30 + BAD_TIMES),
            phone,
            device,
            rng.choice(["c1", "C1", "c2", "", None]),
            rng.choice(["a.test", "A.TEST", " a.test", "b.test", "c.test", "", None]),
            *rng.choices(flows, k=2),
            rng.choice([200, 399, 400, 503, None]),
        )

    records_by_key = {
        row[:2]: row for row in (make_record(rng.randrange(900)) for _ in range(1200))
    }
    return [*records_by_key.values(), *rng.choices(list(records_by_key.values()), k=60)]


def _archive_term_lines(rng):
    def make_line():
        key = rng.choice(["red", "red", "Red", "é", "a-", ""]) + rng.choice(
            ["-->"] * 9 + ["->"]
        )
        count = rng.choice(NUMBERS + BAD_NUMBERS)
        template = rng.choice(["{}\t{}"] * 6 + ["\t{}\t\t{}", "{}\t{}\textra", "{} {}"])
        return rng.choice(
            [template.format(key + rng.choice([*DOCS, ""]), count)] * 20 + [None, ""]
        )

    return [(n, rng.randrange(3), make_line()) for n in range(400)]


def _archive_word_counts(rng):
    counts = [0, 1, 1, 2, 7, 2**31 - 1, -(2**31), -3]
    words = [*WORDS, "", "a\tb"]
    return [
        (rng.randrange(3), rng.choice(words), rng.choice(counts)) for _ in range(300)
    ]


def _archive_flow_totals(rng):
    months = [date(2023, 10, 1), date(2023, 11, 1), date(2024, 1, 1)]
    keys = [
        (f"{n:03}", month)
        for n in range(5, 20)
        for month in months
        if rng.random() < 0.7
    ]
    return [(*key, *rng.choices([0, -1, 40, 2**40], k=2)) for key in keys]


_TABLE_GENERATORS = {
    "corpus_lines": _corpus_lines,
    "corpus_changes": _corpus_changes,
    "documents": _documents,
    "doc_genres": _doc_genres,
    "stop_lists": _stop_lists,
    "search_requests": _search_requests,
    "stored_files": _stored_files,
    "flow_log": _flow_log,
    "flow_records": _flow_records,
    "archive_term_lines": _archive_term_lines,
    "archive_word_counts": _archive_word_counts,
    "archive_flow_totals": _archive_flow_totals,
}
