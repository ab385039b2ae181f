"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes the session, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, including any extras. Empty input produces empty output, and nulls in non-text columns
have no effect unless a stage documents otherwise.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dinemart.llm.bpe import encode, load_vocabulary
from dinemart.llm.decontamination import drop_contaminated
from dinemart.llm.guess_cost import GuessModel
from dinemart.llm.near_duplicates import drop_near_duplicates
from dinemart.llm.quality_rules import drop_low_quality, fit_line_model
from dinemart.llm.secret_scan import extract_common_words, redact_secrets
from dinemart.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path
from dinemart.session import build_session
from dinemart.sources.scratch import materialize, release
from dinemart.sources.snapshot import read_with_inferred_schema


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or mostly boilerplate.

    Duplicate rows are kept or dropped together. The line model is trained on the ``documents`` table
    in ``sf_dir`` rather than on ``docs``, because the labels refer to that table.
    """
    model = fit_line_model(
        read_with_inferred_schema(spark, sf_dir, "documents"),
        read_with_inferred_schema(spark, sf_dir, "labels"),
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster (nulls last).

    Identical rows count as duplicates, and all null and empty texts are duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null text are kept.
    """
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for redacted texts. Preserves all rows and nulls."""
    model = GuessModel(
        extract_common_words(load_vocabulary(vocabulary_path(BYTE_BPE_FILE)))
    )
    return redact_secrets(
        docs, model, length="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with byte-level BPE ``ids`` and ``n_tokens``. Null or empty text produces no ids."""
    return encode(docs, load_vocabulary(vocabulary_path(BYTE_BPE_FILE))).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
