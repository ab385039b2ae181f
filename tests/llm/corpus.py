"""Helpers for building small test corpora. All texts, including credential-like strings, are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly".split(),
    "de": "sch ung keit ver ge ein ach lich ü ö pf tz zu ie ß".split(),
    "ru": "при ве то ска ни ло жи да ше мы ую ть ко ра го".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "x",
    "12345 !!! ???",
    "\0 nul\0byte \x1c\x1f\x7f",
    "no\xa0break space\x85next line",
    "İSTANBUL ǅ ẞ K ΟΔΟΣ 😀😀 é é 中文没有空格",
    "it's 'll<|endoftext|> <|endoftext|>\n\n  x",
    "a b c a b c\na b c\na b c\r\n\n\n#*$%&|<> a b",
    "CC-BY cc  by, ALL RIGHTS\nRESERVED. ccby General_Public_License écc by",
    'é😀 PassWord = "abc123def" toKen=abcdefgh token=token: abcdefg AKIA'
    + "A1" * 8
    + " api_key:"
    + "0f" * 12,
    "long" * 5_000,
    "word " * 30_000,
]


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    sentences = []
    while words:
        sentence_length = min(words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= sentence_length
    return "".join(sentences).strip()


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: a navigation menu, all-caps text or symbol noise."""
    text = prose(rng, words)
    return rng.choice(
        [
            text.replace(" ", " | "),
            text.upper().replace(" ", "!! "),
            text.replace(" ", "### "),
        ]
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, _document_rows(texts))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(
    corpus_dir: Path,
    texts: Iterable[str | None],
    labels: Iterable = (),
    benchmark: Iterable = (),
) -> str:
    """Write the documents, labels and benchmark tables as Parquet and return the directory path."""
    spark_types = {"long": LongType(), "int": IntegerType(), "string": StringType()}
    tables = {
        "documents": (DOCUMENTS_SCHEMA, _document_rows(texts)),
        "labels": (LABELS_SCHEMA, labels),
    }
    for name, (schema_ddl, rows) in (
        tables | {"benchmark": (BENCHMARK_SCHEMA, benchmark)}
    ).items():
        schema = StructType()
        for column, type_name in map(str.split, schema_ddl.split(",")):
            schema.add(column, spark_types[type_name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def _document_rows(texts: Iterable[str | None]) -> list[Sequence]:
    return [
        (doc_id, text, "en", "test", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
