"""A small dataset of edge cases. All names and malformed text are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rooktally.sources.dataset import SCHEMAS, get_table_path

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAMES = [
    *(
        "ana",
        "Ana",
        "ana ",
        "bo",
        "cy",
        "Doe, Jan",
        "",
        "?",
        'say "hi"] now',
        "tab\there",
    ),
    *(
        "x White win",
        "\ufeffmarked",
        "\uffee",
        "😀",
        "é",
        "e\u0301",
        "new\u2028line",
        "back\\slash",
    ),
]
RESULTS = [
    "1-0",
    "1-0",
    "1-0",
    "0-1",
    "0-1",
    "1/2-1/2",
    "*",
    "0-0",
    "1/2",
    "½-½",
    " 1-0",
    "",
    "1",
]
NUMBERS = [
    *(
        "7",
        "048",
        "+07",
        "-0",
        "-5",
        "1600",
        "1599",
        "2100",
        " 12",
        "\x0112\t",
        "\x7f3",
        "",
        "-",
    ),
    *(
        "5.0",
        "1e3",
        '"5"',
        "٣",
        "1 2",
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 30 + "9",
    ),
]
MOVE_TEXTS = [
    *(
        "1. e4 e5 2. Nf3! $2 {a note} Nc6+ {White gives up} 0-1",
        "1. e4 e5 2. Nf3 Nc6 3. Bb5#",
    ),
    *(
        "1. e4{x}e5\t2.\rNf3\nNf3 Nf3",
        "1. e4 e5 {cut off Nf3",
        "1.e4 e5",
        "1. e4\x0be5 d4",
        "e4",
    ),
    *(
        "1. e4 e5x",
        "1. d4 } d5 {a {b} c5 {}  1/2-1/2\n",
        "{only} *\u2028",
        "",
        "1. É4 a+b?! O-O",
    ),
    "1. d4 d5 " + "Ke2 Ke7 Ke1 Ke8 " * 40 + "{Peace agreed} 1/2-1/2",
]
WORDS = [
    "ab",
    "Ab",
    "ab,",
    "50%",
    "0_",
    "a\x0bb",
    "a\xa0b",
    "\ufeffab",
    "😀",
    "\uffee",
    '"q"',
    "\\",
]


def write_dataset(folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write a Parquet dataset to ``folder``. Tables missing from ``tables`` are written empty."""
    for table_name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(", ")]
        schema = pa.schema(
            {field: _ARROW_TYPES[data_type] for field, data_type in fields}
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), get_table_path(folder, table_name)
        )
    return folder


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, with nulls, duplicates, ties, extremes and special characters."""
    rng = random.Random(seed)
    return {
        "pgn_files": _generate_deliveries(rng),
        "games": _generate_games(rng),
        "players": _generate_players(rng),
        "text_lines": _generate_line_rows(rng, lambda: _random_text_line(rng)),
        "int_lines": _generate_line_rows(rng, lambda: _random_int_line(rng)),
        "roster_lines": _generate_line_rows(rng, lambda: _random_roster_line(rng)),
        "tuples_a": _generate_tuple_rows(rng, 200),
        "tuples_b": _generate_tuple_rows(rng, 80),
        "openings": [
            *(("A00", "King", "One", "e4"), ("A01", "King", None, "e4 e5 Nf3")),
            *(("B07", None, "Twin", "e4 e5 Nf3"), ("C10", "Queen", "None", None)),
            *(
                ("D20", "Queen", "Long", "d4 d5 Ke2 Ke7 Ke1 Ke8 Ke2"),
                ("E99", "", "Gap", "e4  e5"),
            ),
            *(("E98", "", "Empty", ""), ("E97", "", "Padded", "e4 e5 ")),
        ],
        "rating_bands": [
            (4, "Low", 0),
            (3, "Mid", 1500),
            (2, "Twin", 1500),
            (1, "Top", INT_MAX),
        ],
        "search_terms": list(
            enumerate([*WORDS, "ab", "", None, "b a", "%", ".*", "ab ab ab"])
        ),
        "tuples_low": _generate_range_rows(rng, range(-40, 4)),
        "tuples_high": _generate_range_rows(rng, range(50)),
        "watch_terms": list(
            enumerate([None, *(_random_text_line(rng)[1:] for _ in range(200))])
        ),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _random_timestamp(rng: random.Random, year: int) -> datetime:
    day = datetime(year, rng.choice([1, 2, 3, 3, 9, 10, 12]), 1)
    return day + timedelta(
        minutes=rng.choice([-31, -1, 0, 0, 29, 30, 60, 91, 1440, 1441])
    )


def _random_pgn_record(rng: random.Random) -> str:
    tags = {
        "Event": "Club night",
        "EventDate": "2024.01.01",
        "GameNo": rng.choice([*NUMBERS, str(rng.randrange(300)), "9" * 19]),
        "White": rng.choice(NAMES),
        "Black": rng.choice(NAMES),
        "WhiteElo": rng.choice(["1700", rng.choice(NUMBERS)]),
        "BlackElo": rng.choice(["1600", rng.choice(NUMBERS)]),
        rng.choice(["WhiteIsComp", "BlackIsComp", "Team_2"]): rng.choice(
            ["Yes", "yes", "No"]
        ),
        "Date": rng.choice(
            ["2024.02.29", "2023.02.29", "2024.1.05", "????.??.??", "0001.01.01"]
        ),
        "Time": rng.choice(["12:30:00", "25:00:00"]),
        "PlyCount": rng.choice(NUMBERS),
        "Result": rng.choice(RESULTS),
    }
    lines = []
    for name, value in tags.items():
        line = f'[{name} "{value}"]'
        malformed = [
            [],
            [line, f'[{name} "0-1"]'],
            [" " + line],
            [line.lower()],
            [line[:-2], line],
        ]
        malformed += [[line[:-1]], [line + ' ; "note"]'], ["x\u2028" + line]]
        lines += rng.choice(malformed) if rng.random() < 0.12 else [line]
    return "\n".join([*lines, "", rng.choice(MOVE_TEXTS), "", ""])


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    contents = [
        None,
        "",
        "\n",
        "[Event ",
        '[White "lone"]\n[Black "pair"]\n[Result "1-0"]',
    ]
    contents.append(
        '\ufeff[Result "1-0"]\n[Event \n[Event [White "inline"]\n'
        + _random_pgn_record(rng)[1:]
    )
    for _ in range(30):
        text = "".join(_random_pgn_record(rng) for _ in range(rng.randrange(1, 12)))
        crlf = text.replace("\n", "\r\n")
        cr = text.replace("\n", "\r")
        prefixed = "A note\n" + text
        no_first_line = text.partition("\n")[2]
        truncated = text[: len(text) // 2]
        contents.append(
            rng.choice(
                [
                    text,
                    text,
                    crlf,
                    cr,
                    prefixed,
                    no_first_line,
                    truncated,
                    text.rstrip(),
                ]
            )
        )
    file_names = [
        "a.pgn",
        "A.pgn",
        "../up.pgn",
        "_hidden",
        "",
        "with space%20.gz",
        "ü" * 200,
        "b/c.pgn",
    ]
    ids = rng.sample(range(1000), len(contents))
    return [
        (i, rng.choice(file_names), _random_timestamp(rng, 2024), text)
        for i, text in zip(ids, contents)
    ]


def _generate_games(rng: random.Random) -> list[tuple]:
    ratings = [0, 1499, 1500, 1549, 1550, 1700, 2100, -3, INT_MIN, INT_MAX]
    rows = []
    for _ in range(500):
        nullable = (
            "Ladder blitz",
            rng.choice(["ana", rng.choice(NAMES)]),
            rng.choice(NAMES),
            *rng.choices(ratings, k=2),
            *rng.choices(["Yes", "yes", None], weights=[1, 5, 60], k=2),
            rng.choice(["180+2", "60+0", "-", "40/7200", ""]),
            _random_timestamp(rng, rng.choice([2023, 2023, 2023, 1970])),
            rng.choice(
                ["A00", "A01", "B07", "C10", "D20", "E99", "a00", "?", "", "A00\n"]
            ),
            rng.choice([0, 1, 4, 9, 10, 49, 50, 162, -7, INT_MAX]),
            rng.choice(RESULTS),
            rng.choice(MOVE_TEXTS) + rng.choice(["", "", " h4", " a3 b6"]),
        )
        row = (
            rng.randrange(300),
            *[_maybe_null(rng, v) for v in nullable],
            _random_timestamp(rng, 2023),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _random_profile_text(rng: random.Random) -> str:
    long_texts = [
        "x" * 127,
        "x" * 128,
        " " + "😀" * 129,
        "x" * 127 + " y",
        "x" * 128 + "\x00 ",
    ]
    return rng.choice([*long_texts, "", " \t\x01", "\xa0kept\xa0", "\x7f", 'a "b" \\c'])


def _generate_players(rng: random.Random) -> list[tuple]:
    rows = []
    for handle in [*NAMES[:-3], "idle one"]:
        profile = (
            rng.choice(
                ["Ostrane", "ostrane", "Ostrane ", "Dunmarq", "mar", "", "😀", "\uffee"]
            ),
            rng.choice([-1, 0, 1500, 1499, INT_MAX]),
            rng.choice(["active", "active", "idle", "closed", "Closed"]),
            _random_timestamp(rng, 2020),
            _random_profile_text(rng),
        )
        rows.append((handle, *[_maybe_null(rng, value) for value in profile]))
    return rows


def _random_text_line(rng: random.Random) -> str:
    separators = [" ", " ", "  ", "\t", "\f"]
    return "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(rng.randrange(9))
    )


def _random_int_line(rng: random.Random) -> str:
    field_count = rng.choice([4, 4, 4, 4, 1, 3, 5])
    return ",".join(
        rng.choice([*NUMBERS[:5], rng.choice(NUMBERS)]) for _ in range(field_count)
    )


def _random_roster_line(rng: random.Random) -> str:
    handle = rng.choice([*NAMES, "newcomer", " ", "h" * 130])
    return f"{handle},{rng.choice(['', ' Velmora '])},{rng.choice(NUMBERS)},{_random_profile_text(rng)}"


def _generate_line_rows(rng: random.Random, make_line) -> list[tuple]:
    lines = ["\ufeff" + make_line(), None, "", "\r", " ", ",,,"]
    for _ in range(200):
        suffix = rng.choice(["", "", "", "\r", "\n" + make_line(), "\r" + make_line()])
        lines += [make_line() + suffix] * rng.choice([1, 1, 2])
    return [
        (i, rng.choice(["a.txt", "a.txt", "A.txt", ""]), line)
        for i, line in enumerate(lines)
    ]


def _generate_tuple_rows(rng: random.Random, row_count: int) -> list[tuple]:
    keys = [7, 7, 7, 48, 0, -5, 2**63 - 1, -(2**63), *rng.sample(range(30), 12)]
    edge_values = [
        INT_MIN,
        INT_MAX,
        INT_MAX,
        -4,
        -3,
        0,
        1,
        *rng.sample(range(-50, 50), 10),
    ]
    return [
        (
            rng.choice(keys),
            rng.randrange(4),
            rng.randrange(-2, 3),
            rng.choice(edge_values),
        )
        for _ in range(row_count)
    ]


def _generate_range_rows(rng: random.Random, key_range: range) -> list[tuple]:
    keys = [*key_range, None, 2**63 - 1, -(2**63)]
    return [
        (rng.randrange(99), rng.choice(keys), _maybe_null(rng, 1)) for _ in range(120)
    ]
