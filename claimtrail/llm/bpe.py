"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Frequent words in the corpus are encoded once and compiled into a transducer, which the executors memory-map.
All other words are encoded on the fly with the same merge rules, so the lexicon affects speed but not token IDs.
"""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    get,
    lit,
    make_valid_utf8,
    transform,
    unhex,
)

from claimtrail.llm.batches import Columns, add_columns, count_keys
from claimtrail.llm.byte_level import (
    encode_by_pretokens,
    read_tokenizer_definition,
    pretokenize_texts,
)
from claimtrail.llm.frames import text_column
from claimtrail.llm.merges import SHORT_WORD_BYTES, MergeRules, load_merge_rules
from claimtrail.llm.ragged import Ragged
from claimtrail.llm.transducer import Lexicon, compile_lexicon
from claimtrail.sources.storage import (
    write_application_file,
    materialize,
    materialize_with_cleanup,
)


def build_lexicon_from_words(words: Sequence[bytes], rules: MergeRules) -> bytes:
    """Compile a lexicon from the given pre-tokens and the special tokens."""
    token_ids = rules.encode(Ragged.of_bytes(pa.array(words, pa.binary())))
    entries = {word: tuple(ids.tolist()) for word, ids in zip(words, token_ids)}
    return compile_lexicon(
        entries | {token: (token_id,) for token, token_id in rules.specials.items()}
    )


def build_lexicon(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_words: int = 1 << 16,
    min_share: float = 2e-7,
) -> bytes:
    """Compile a lexicon of the ``max_words`` most frequent short pre-tokens, breaking ties by their bytes.

    A pre-token must account for at least ``min_share`` of all occurrences, so at most ``1 / min_share`` are ranked.
    """
    rules = load_merge_rules(read_tokenizer_definition(tokenizer_path))
    special_tokens = rules.specials

    def extract_short_pretokens(batch: pa.RecordBatch) -> Columns:
        pretokens, _ = pretokenize_texts(batch["text"], special_tokens)
        return [
            pretokens.filter(
                pc.less_equal(pc.binary_length(pretokens), SHORT_WORD_BYTES)
            )
        ]

    def get_top_words() -> DataFrame:
        counts = materialize(
            count_keys(
                documents.select(text_column()), extract_short_pretokens, "word binary"
            )
        )
        min_count = counts.agg(F.sum("count") * min_share).scalar()
        return (
            counts.where(col("count") >= min_count)
            .orderBy(desc("count"), "word")
            .limit(max_words)
        )

    return build_lexicon_from_words(
        materialize_with_cleanup(documents.sparkSession, get_top_words)
        .toArrow()["word"]
        .to_pylist(),
        rules,
    )


def encode_batch(texts: pa.Array, lexicon: Lexicon, rules: MergeRules) -> Ragged:
    """Encode each text to token IDs by lexicon lookup, falling back to BPE merges for missing words."""

    def encode(pretokens: pa.Array) -> Ragged:
        words = Ragged.of_bytes(pretokens)
        lexicon_ids = lexicon.look_up(words)
        miss_indices = np.flatnonzero(lexicon_ids.lengths == 0)
        row_indices = np.arange(len(words))
        row_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return Ragged.stacked(
            [lexicon_ids, rules.encode(words.take(miss_indices))]
        ).take(row_indices)

    return encode_by_pretokens(texts, rules.specials, encode)


def encode_texts(
    documents: DataFrame, lexicon: bytes, tokenizer_path: str | None = None
) -> DataFrame:
    """Add an ``ids`` column with the token IDs of the full ``text``. Null or empty text gives an empty array.

    ``lexicon`` must come from `build_lexicon` with the same tokenizer. Special tokens in the text map to their IDs.
    """
    spark = documents.sparkSession
    filename = f"lexicon-{uuid.uuid4().hex}.arrow"
    spark.sparkContext.addFile(write_application_file(spark, filename, lexicon))
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer_path))

    def encode(batch: pa.RecordBatch) -> Columns:
        return [
            encode_batch(
                batch["text"],
                Lexicon(SparkFiles.get(filename)),
                load_merge_rules(definition.value),
            ).to_lists()
        ]

    return add_columns(documents, encode, "ids array<int>", text_column())


def decode_ids(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens and skipping null or unknown IDs.

    Invalid UTF-8 is replaced with U+FFFD. The lookup runs in the JVM because a Python UDF after `encode_texts`
    would start a second worker per task, with its own copy of the merge rules and the batch.
    """
    tokens = load_merge_rules(
        read_tokenizer_definition(tokenizer_path)
    ).tokens.to_pylist()
    # A token may contain a partial UTF-8 sequence, so concatenate tokens as hex before decoding.
    hex_vocab = _hex_literal(encoded_df.sparkSession, tokens)
    hex_text = concat_ws(
        "", transform("ids", lambda token_id: get(hex_vocab, token_id.try_cast("int")))
    )
    return encoded_df.withColumn(
        "decoded", make_valid_utf8(unhex(hex_text).cast("string"))
    )


def _hex_literal(spark: SparkSession, values: Sequence[bytes]) -> Column:
    """Build a single array literal of hex strings.

    Passing a Python list to `F.lit` would create one expression and one JVM call per value.
    """
    comma_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile(",")
    return lit(comma_pattern.split(",".join(value.hex() for value in values), -1))
