"""Builders for small test corpora. All texts, URLs and ids are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import table_path
from tests.support import make_df

TABLES = ("documents", "labels", "embeddings", "pages")
MAX_ID = 2**63 - 1

# Internal and output column names of the operators. Input columns with the same names must not interfere with them.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "text_hash",
    "size",
    "key",
    "place",
    "block",
    "label",
    "count",
    "_salt",
    "Kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "one two three four",
    "one two three four five",
    "Ünïcode ÜNÏCODE 東京\N{NO-BREAK SPACE}joined \N{FILM FRAMES} \x00 \x1c \x85 e\N{COMBINING ACUTE ACCENT}",
    "it's <|endoftext|> 3.14, done... (really)!.",
    "again and again and again and again and again",
    "x" * 5000,
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words, per_line=12):
    syllables = ["ka", "lo", "mi", "ten", "sur", "ba", "do", "rin", "vel", "o"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, n_words, per_line)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_docs_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    df = make_df(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def with_edge_case_rows(texts):
    """Return (id, text) rows for ``texts``, plus edge-case texts, duplicate rows, and duplicate, null and extreme ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        rows[-1],
        (1, texts[2]),
        (None, texts[1]),
        (None, None),
        (MAX_ID, "last"),
        (-7, texts[0]),
    ]


def make_edge_case_tables():
    rng = random.Random(5)
    footers = ["", "\n Common FOOTER. \r", "\ncommon footer."]
    texts = [
        generate_text(rng, rng.randint(60, 160)) + rng.choice(footers)
        for _ in range(300)
    ]
    low_quality_texts = [" | ".join(generate_text(rng, 60).split()) for _ in range(20)]
    duplicates = [
        texts[0],
        texts[0].upper(),
        apply_random_edits(rng, texts[1], 1),
        "Released under the MIT\nLicense. " + texts[2],
    ]
    texts += [
        *low_quality_texts,
        *duplicates,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 6000),
    ]
    documents = {
        "doc_id": [*range(len(texts) - 1), MAX_ID],
        "text": texts,
        "lang": [None] * 30 + ["en"] * (len(texts) - 30),
        "source": rng.choices(["web", "Web", "books", "é", "", None], k=len(texts)),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    vectors = [[rng.randint(-4, 4) / 4 for _ in range(3)] for _ in range(120)]
    vectors[50:57] = [
        None,
        [None, 1, 1],
        [float("nan"), 1, 1],
        [float("-inf"), 1, 1],
        [],
        [0.001],
        [1, 1, 1, 1],
    ]
    bodies = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        *["<p>copy</p>" * 20] * 3,
    ]
    urls = [None, *["https://example.org/a b\n"] * 9]
    return {
        "documents": pa.table(documents),
        "labels": pa.table(
            {
                "doc_id": range(321),
                "quality": pa.array([1] * 300 + [0] * 20 + [None], pa.int32()),
            }
        ),
        "embeddings": pa.table(
            {
                "vec_id": range(120),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
        "pages": pa.table({"page_id": range(8, -2, -1), "url": urls, "html": bodies}),
    }


def write_tables(data_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


def read_rows(data_dir, name="documents"):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create(name)
        return connection.sql(sql).to_arrow_table()
