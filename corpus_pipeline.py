"""Build training sequences from raw documents through quality filtering, deduplication and sequence packing.

Each stage takes a session, the previous stage's output, and the source table folder. All stages but the last
preserve the input columns. The first stage drops documents with null or empty text; later stages handle these and
duplicate rows as documented by their operators. A document whose text is entirely removed is kept with an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from claimtrail.llm.boilerplate import remove_boilerplate
from claimtrail.llm.classifier import filter_by_quality_score
from claimtrail.llm.near_duplicates import drop_near_duplicates
from claimtrail.llm.packing import pack_documents
from claimtrail.llm.queries import quality_model, read_table
from claimtrail.llm.substrings import remove_repeated_spans
from claimtrail.sources.storage import materialize, materialize_with_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality_score(docs, quality_model(spark, sf_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop boilerplate lines that appear in many documents from the same source."""
    return _unpack_with_edited_text(remove_boilerplate(_pack_rows(docs, "source")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return _unpack_with_edited_text(remove_repeated_spans(_pack_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with their positions in 1024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", remove_duplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet in the shared folder."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for stage_index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
        return docs

    return materialize_with_cleanup(spark, apply_stages)


def _pack_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack each row into a struct so that count columns added by an operator can't overwrite the input columns.

    The struct holds an empty placeholder for the text, which would otherwise be shuffled and buffered twice.
    """
    document = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", *extra_columns, document.alias("document"))


def _unpack_with_edited_text(edited_docs: DataFrame) -> DataFrame:
    """Unpack the ``document`` struct with the edited text, recomputing ``n_chars`` if present."""
    document = col("document").withField("text", col("text"))
    if "n_chars" in edited_docs.schema["document"].dataType.names:
        document = document.withField("n_chars", length("text").cast("long"))
    return edited_docs.select(document.alias("document")).select("document.*")
