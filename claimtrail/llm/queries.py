"""Queries that run each operator on a full Parquet table in a source folder and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from claimtrail.llm.boilerplate import remove_boilerplate
from claimtrail.llm.bpe import build_lexicon, decode_ids, encode_texts
from claimtrail.llm.classifier import NeighbourModel, fit_classifier, score_quality
from claimtrail.llm.language_model import fit_language_model, score_texts
from claimtrail.llm.near_duplicates import find_near_duplicate_groups
from claimtrail.llm.neighbours import build_index, search_index
from claimtrail.llm.packing import pack_documents
from claimtrail.llm.quality_rules import fit_profiles, apply_quality_rules
from claimtrail.llm.substrings import remove_repeated_spans
from claimtrail.llm.token_files import read_token_files, write_token_files
from claimtrail.sources.storage import create_scratch_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the id's CRC32, so any tool can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove spans duplicated from earlier documents, count the removed words and hash the remaining ones."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_spans(_read_texts(spark, source_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned = remove_boilerplate(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and distance to the corpus's language profiles."""
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(documents, fit_profiles(documents)).drop("text", "lang")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a word-level language model trained on six of seven folds."""
    texts = _read_texts(spark, source_dir)
    held_out = _is_in_fold(2, 7)
    model = fit_language_model(texts.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and return each piece's placement."""
    return pack_documents(
        _read_texts(spark, source_dir), capacity=1024, end_id=0
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to Arrow files in a scratch folder, then read them back and checksum them."""
    folder = create_scratch_folder(spark).path
    write_token_files(_read_texts(spark, source_dir), folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.where(col("vec_id") % 50 == 0)
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(_read_texts(spark, source_dir))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document, then hash its token ids and decoded text."""
    texts = _read_texts(spark, source_dir)
    return decode_ids(encode_texts(texts, build_lexicon(texts))).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, source_dir: str) -> NeighbourModel:
    """Train the quality classifier on the labelled documents, holding out one of three folds."""
    return fit_classifier(
        _read_texts(spark, source_dir),
        read_table(spark, source_dir, "labels").where(~_is_in_fold(1, 3)),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document by the votes of its nearest labelled neighbours."""
    scored = score_quality(
        _read_texts(spark, source_dir), quality_model(spark, source_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_in_fold(1, 3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
