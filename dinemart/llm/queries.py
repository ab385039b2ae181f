"""Corpus queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    map_from_arrays,
    sha2,
    size,
    sort_array,
    transform,
)

from dinemart.llm.bpe import decode, encode, load_vocabulary
from dinemart.llm.decontamination import find_contamination
from dinemart.llm.guess_cost import GuessModel
from dinemart.llm.language_id import fit_language_model, identify_language
from dinemart.llm.lattice import load_pieces
from dinemart.llm.license_scan import scan_licenses
from dinemart.llm.lm_scoring import score_likelihood
from dinemart.llm.near_duplicates import near_duplicate_classes
from dinemart.llm.quality_rules import assess_quality, fit_line_model
from dinemart.llm.secret_scan import (
    GUESSED_KIND,
    SECRET_PATTERNS,
    extract_common_words,
    scan_secrets,
)
from dinemart.llm.token_counts import count_tokens, split_prose_sections
from dinemart.llm.toxicity import fit_toxicity_model, score_toxicity
from dinemart.llm.training import in_fold
from dinemart.llm.vocabularies import BYTE_BPE_FILE, SENTENCEPIECE_FILE, vocabulary_path
from dinemart.sources.snapshot import read_with_inferred_schema


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's smallest id."""
    clusters_df = near_duplicate_classes(
        read_with_inferred_schema(spark, sf_dir, "documents")
    )
    return clusters_df.select("doc_id", "class_id", "class_size")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(vocabulary_path(BYTE_BPE_FILE))
    encoded_df = encode(
        read_with_inferred_schema(spark, sf_dir, "documents"), vocabulary, packed=True
    )
    return decode(encoded_df.select("doc_id", "n_tokens", "ids"), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest of the fixed-pattern spans."""
    model = GuessModel(
        extract_common_words(load_vocabulary(vocabulary_path(BYTE_BPE_FILE)))
    )

    def format_secret_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(
        read_with_inferred_schema(spark, sf_dir, "documents"), model
    ).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_secret_spans(
                F.filter("secrets", lambda secret: secret["kind"] != GUESSED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_secret_spans(col("secrets")).alias("spans"),
        count_secrets(GUESSED_KIND),
        array_max("secrets.guess_cost").alias("max_guess_cost"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    docs, benchmark = (
        read_with_inferred_schema(spark, sf_dir, table)
        for table in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, with one of five label folds held out of training."""
    docs, labels = (
        read_with_inferred_schema(spark, sf_dir, table)
        for table in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 5, 0)
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans("toxic_spans"),
    )


def likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under word and subword models, with one of seven folds held out."""
    held_out = in_fold("doc_id", 7, 2).alias("held_out")
    docs = read_with_inferred_schema(spark, sf_dir, "documents").select(
        "doc_id", held_out, "text"
    )
    return score_likelihood(
        docs, load_pieces(vocabulary_path(SENTENCEPIECE_FILE)), ~col("held_out")
    )


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's lead, body and closing line, assigning tokens by largest overlap."""
    vocabulary = load_vocabulary(vocabulary_path(BYTE_BPE_FILE))
    counts_df = count_tokens(
        read_with_inferred_schema(spark, sf_dir, "documents"),
        vocabulary,
        split_prose_sections(),
        rule="majority",
    )
    counts_by_section = map_from_arrays(
        "section_tokens.name", "section_tokens.n_tokens"
    )
    section_cols = (
        counts_by_section[name].alias(f"{name}_tokens")
        for name in ("lead", "body", "closing")
    )
    return counts_df.select("doc_id", "n_tokens", *section_cols, "n_crossing")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's noise and repetition metrics, content share and quality filter result."""
    docs, labels = (
        read_with_inferred_schema(spark, sf_dir, table)
        for table in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = assess_quality(docs, fit_line_model(docs, labels))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and where any of the three base phrases match."""
    scanned_df = scan_licenses(read_with_inferred_schema(spark, sf_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("detections", lambda detection: detection["base"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with one of three folds held out of training."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    predictions_df = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _format_spans(spans_col: str) -> Column:
    """Format an array of spans as comma-separated start:end pairs."""
    return array_join(
        transform(spans_col, lambda span: concat_ws(":", span["start"], span["end"])),
        ",",
    ).alias(spans_col)
