"""A small corpus of edge cases. All texts, pages and labels are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rooktally.sources.dataset import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Added to every table to test name collisions with columns that the operators use or add.
CONFLICTING_COLUMN_NAMES = (
    "row added fingerprint component_id spans n_words position shard slot pool ids host paths "
    "path score rank id vector list size key start"
).split()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "two words",
        "a b c d",
        "A B\tC\nD",
    ),
    *(
        "É é e\u0301 😀 \ufeff x\xa0y \u2028 z\u3000 \x85 w",
        "nul\x00a\x00 \x1c \x7f it's I'll 'd",
    ),
    *(
        "<|endoftext|> is ordinary text",
        "  two  spaces \n\n and \n end  ",
        "!!! ... ???",
    ),
]


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words with occasional periods."""
    suffixes = ["", "", "", "", "", "."]
    return " ".join(
        f"w{rng.randrange(vocab_size):x}{rng.choice(suffixes)}"
        for _ in range(num_words)
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as a list of row tuples."""
    arrow_table = pq.read_table(get_table_path(data_dir, table), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def read_texts(data_dir: str) -> dict[int, str]:
    """Return document texts keyed and ordered by ID, replacing nulls with empty strings."""
    rows = sorted(read_rows(data_dir, "documents", "doc_id", "text"))
    return {doc_id: text or "" for doc_id, text in rows}


def write_corpus(data_dir: Path, tables: dict[str, list[tuple]], files: int = 3) -> str:
    """Write all corpus tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = {
            field: _ARROW_TYPES[dtype]
            for field, dtype in map(str.split, ddl.split(", "))
        }
        schema = pa.schema(
            fields | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
        )
        rows = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMN_NAMES)))
            for row in tables.get(name, [])
        ]
        path = Path(get_table_path(str(data_dir), name))
        path.mkdir()
        for part in range(files):
            table = pa.Table.from_pylist(rows[part::files], schema)
            pq.write_table(table, path / f"{part}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows with nulls, empty and very long texts, duplicates, ties and extreme IDs."""
    rng = random.Random(seed)
    items = [prose(rng, num_words) for num_words in (13, 14, 40, 40, 5, 1)]
    benchmark = [
        *enumerate([*items, items[2], "", None, "?!"], 5),
        (6, "A b"),
        (None, "two words"),
    ]
    documents = _generate_documents(rng, items)
    labels = [0, 1, 1, None]
    return {
        "documents": documents,
        "benchmark": benchmark + benchmark[:1],
        "labels": [(row[0], *rng.choices(labels, k=2)) for row in documents[::2]]
        + [(999, 1, 1)],
        "pages": _generate_pages(rng),
        "embeddings": _generate_embeddings(rng),
    }


def _generate_documents(rng: random.Random, items: list[str]) -> list[tuple]:
    duplicate = prose(rng, 300)
    passage = prose(rng, 60)
    long_text = prose(rng, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[200_000:] + " " + items[2],
        "x" * 40_000,
        "ha " * 3000,
    ]
    texts += (
        [duplicate] * 30
        + [f"{duplicate} {prose(rng, 2)}" for _ in range(20)]
        + ["ha " * 20]
    )
    texts += [
        f"{prose(rng, 30)}\n{passage[start:]}  {prose(rng, 9)}"
        for start in range(0, 200, 10)
    ]
    texts += [
        f"{prose(rng, size)} {item.upper()}!"
        for item in items
        for size in (3, 247, 248)
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 500), len(texts) - 2)]
    rng.shuffle(ids)
    langs = ["en", "de", None]
    sources = ["hot", "hot", "b", "", None]
    return [
        (
            doc_id,
            text,
            rng.choice(langs),
            rng.choice(sources),
            None if text is None else len(text),
        )
        for doc_id, text in zip(ids, texts)
    ]


def _generate_pages(rng: random.Random) -> list[tuple]:
    article = f"<nav><a>Home</a></nav><article><p>{prose(rng, 20)}</article>"
    pages = [article] * 5 + [None, "", "<", "<![bad", "plain", "<div>" * 5000 + "deep"]
    pages.append("<article>" + f"<p>{prose(rng, 50)}" * 2000)
    urls = [None, "", "no url", "https://a.example/1", "HTTP://www.A.example:80/2"]
    return [
        (page_id, urls[page_id % len(urls)], html)
        for page_id, html in enumerate(pages * 2)
    ]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    def make_vector(scale: float) -> list[float]:
        return [scale * rng.gauss(0, 1) for _ in range(20)]

    invalid = [None, [], [0.0] * 20, make_vector(1)[:5]]
    invalid += [
        [value, *make_vector(1)[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors = [make_vector(rng.choice([1e-30, 0.5, 1, 2])) for _ in range(300)] + [
        make_vector(1)
    ] * 150
    vectors += [make_vector(1e30), *invalid * 6]
    rng.shuffle(vectors)
    return [(vec_id, embedding, None) for vec_id, embedding in enumerate(vectors, -100)]
