"""Small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, added to test inputs to detect collisions.
CONFLICTING_COLUMN_NAMES = (
    "count digest kept keep_id row key group size copies counts limits id ids weight _salt "
    "component fingerprint quality length blocks shard part n_words n_tokens"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords \n",
    "no break space \u0085 and\x1fcontrols\x00 too",
    "ÉTÉ été İstanbul ΟΔΟΣ 漢字 🙂🙂 it's 1,234.5",
    "a <|endoftext|> b<|startoftext|>c",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate text from seeded random words that are very unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnorstu", k=5)) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = words(text)
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = generate_text((seed, position), 1)
    return " ".join(tokens)


def documents(rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples, padding short ones with nulls."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    df = SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with unusual and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 30_000),
                "la " * 20_000,
                generate_text(1, 80),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (3, generate_text(2, 70)),
        (None, generate_text(1, 80)),
        (None, None),
    ]


def read_document_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.builders.collect_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
