"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from importlib import import_module
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from storemart.definitions import build_sql
from storemart.llm.tokens import Vocabulary
from tests.support import assert_same_rows, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two words",
    "1234 5678 !!! ²",
    "ÀÉÎ İstanbul ΣΟΦΟΣ Straße ǅ e\u0301 \u212a",
    "no\u00a0break\u2028line\u3000wide\x1cfile\x85next",
    "🙂 日本語のテキスト 🙂 \U0001d11e",
    "nul\0inside and <|endoftext|> too",
    "a a a a a a\r\na a a a a a\r\n\r\n  indented   twice  ",
    "x" * 70_000,
]

# Names that collide with the operators' internal or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row key size position epoch positions target draw cell turn kept outliers group limits "
    "n_words n_lines n_dropped kept_text keep hashes text_hash fingerprint score lang_pred "
    "verdict secrets log_weight rank ids start offset length segment a.b back`tick"
).split()

_SYLLABLES = {
    "en": "th he in er an ing ed ly wh ea the of".split(),
    "de": "sch ung keit ein ch ver ü ß tz pf der und".split(),
    "es": "ción ñ os as ll rr que ado í ja el los".split(),
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate synthetic text that resembles `lang`, with 12 words per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, words, 12)
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def make_document_rows(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    """Build one document row per text, with sequential ids from `start_id`."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, start_id)]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with `CONFLICTING_COLUMNS` added."""
    base_df = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    extended_df = base_df.selectExpr(
        "*", *(f"map('n', {n})" for n in range(len(CONFLICTING_COLUMNS)))
    )
    return extended_df.toDF(*base_df.columns, *CONFLICTING_COLUMNS)


def assert_unchanged_columns(
    result_df: DataFrame, docs_df: DataFrame, *added: str
) -> None:
    """Assert that the result preserves the `documents` columns and values and appends `added`."""
    assert result_df.columns == [
        name for name in docs_df.columns if name not in added
    ] + list(added)
    for row in result_df.limit(1).collect():
        assert all(
            row[name] == {"n": n}
            for n, name in enumerate(CONFLICTING_COLUMNS)
            if name not in added
        )


def sample_rows(folder: Path | str, table: str = "documents") -> list[tuple]:
    """Read a table's rows as tuples, excluding `n_chars`."""
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return [tuple(row.values())[:4] for row in rows]


def write_corpus(
    folder: Path, rows: Sequence[tuple] = (), vectors: Sequence[tuple] = ()
) -> str:
    """Write documents, embeddings and an empty labels table to `folder` and return its path."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            dict(
                doc_id=long_type,
                text=string_type,
                lang=string_type,
                source=string_type,
                n_chars=long_type,
            ),
            [(*row, row[1] and len(row[1]) or 0) for row in rows],
        ),
        "embeddings": (
            dict(vec_id=long_type, embedding=pa.list_(pa.float32())),
            vectors,
        ),
        "labels": (dict(doc_id=long_type, quality=pa.int32(), toxic=pa.int32()), []),
    }
    for name, (columns, table_rows) in tables.items():
        records = [dict(zip(columns, row, strict=False)) for row in table_rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as its SQL definition in DuckDB."""
    with import_module("duckdb").connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(build_sql(query_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def reference_token_ids(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    """Tokenize each text in full and return its token ids followed by the end token id."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]
