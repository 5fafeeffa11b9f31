"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shelflens.llm.tokens import DEFAULT_TOKENIZER

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "va", "dor", "ni", "pe", "ß", "qua"]
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "label",
    "score",
    "keep",
    "fingerprint",
    "tokens",
    "row",
    "others",
    "version",
    "shard",
    "seed",
    "a.b",
]


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def generate_text(rng: random.Random, num_sentences: int) -> str:
    terminators = [". ", ". ", ".\n"]
    sentences = (
        " ".join(words(rng, rng.randint(5, 14))).capitalize() + rng.choice(terminators)
        for _ in range(num_sentences)
    )
    return "".join(sentences).strip()


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def make_edge_case_texts() -> list[str | None]:
    """Return edge cases: null, empty, blank, non-Latin, unusual whitespace, a huge word and a multi-slice text."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "!!! ???",
        "Two  WORDS\x0b",
        "İstanbul ΟΔΟΣ 東京 😀 J̌ é a\xa0 b  c\x00d\x1f e",
        "z" * 3000,
        generate_text(random.Random(0), 17_000),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case texts, a duplicate row, duplicate and null IDs, and null and conflicting columns."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 5)
    texts = [
        *enumerate(make_edge_case_texts()),
        (20, duplicate_text),
        (20, duplicate_text),
        (21, generate_text(rng, 5)),
        (21, generate_text(rng, 5)),
    ]
    texts += [
        (-(2**63), generate_text(rng, 5)),
        (2**63 - 1, generate_text(rng, 5)),
        (None, duplicate_text),
    ]
    rows = [
        (doc_id, text, None, None, None, *CONFLICTING_COLUMNS) for doc_id, text in texts
    ]
    conflicting_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {conflicting_ddl}"
    return spark.createDataFrame(rows, schema).coalesce(3)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def token_ids(
    texts: list[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
