"""Helpers for building small synthetic corpora."""

import hashlib
import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from repeatbuyer.llm.queries import TABLES
from tests.builders import make_arrow_table, make_df

# Edge cases for word splitting, line splitting and code point handling.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "?!",
    "\x00a\x00b",
    "\ufeffstarts with a byte order mark",
    "no\xa0break\u2003em\u2028line\x85next",
    "\u0130STANBUL \u212a STRA\u1e9eE \u03a3\u039f\u03a3",
    "\U0001f600 e\u0301 \U00020000\u4e2d\u6587 \u0663\u0664",
)


def generate_text(seed, n_words, letters="abcdefghiklmnoprstu"):
    """Generate sentences of random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    separators = [
        ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " "
        for i in range(n_words - 1)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_document_rows(texts):
    return [
        (i, text, "en", "web", text and len(text) or 0) for i, text in enumerate(texts)
    ]


def create_documents_df(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, make_document_rows(texts), TABLES["documents"])


def collect_ordered_by_id(df, *columns):
    """Collect one column as values, or several as tuples, ordered by the first (ID) column."""
    sorted_rows = sorted(
        df.select(df.columns[0], *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


def read_rows(data_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def write_table(data_dir, table, rows):
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir()
    for part in range(2):
        pq.write_table(
            make_arrow_table(rows[part::2], TABLES[table]),
            table_dir / f"{part}.parquet",
        )


def run_duckdb_query(data_dir, statement):
    """Run a SQL statement in DuckDB against tables written by ``write_table`` and return the rows."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}/*.parquet')"
        )
    return conn.execute(statement).fetchall()
