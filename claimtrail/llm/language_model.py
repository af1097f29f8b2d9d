"""Document scoring with a variable-order word n-gram model trained on the corpus.

Texts are tokenized into ASCII-lowercased words plus an end token. The root is a unigram model with add-one
smoothing, ``(count + 1) / (tokens + distinct tokens + 1)``, which a `ContextTree` adjusts for the preceding context.
The tree maps all rare words to a single symbol, but they keep their own unigram counts. The vocabulary and the tree
grow with the corpus, so both are DataFrames: their most frequent entries are broadcast and the rest are shuffled.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from claimtrail.llm.batches import Columns, count_keys, map_slices
from claimtrail.llm.context_trees import BOUNDARY, ContextTree
from claimtrail.llm.frames import select_id_and_text, text_column
from claimtrail.llm.ragged import Ragged, lengths_to_offsets
from claimtrail.llm.symbol_strings import (
    SYMBOL_BYTES,
    count_strings,
    encode,
    sum_weights,
    symbol_string,
)
from claimtrail.llm.words import TokenizedTexts
from claimtrail.relational.ordering import with_row_number
from claimtrail.sources.storage import materialize, materialize_with_cleanup

_RARE, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class TreeSettings:
    """Context tree settings. Contexts have up to ``max_depth`` words. A word or n-gram is frequent if it occurs at
    least ``min_count`` times, regardless of corpus size. See `ContextTree.deepened` for ``min_gain`` and ``smoothing``.

    Up to ``head_size`` words, and as many n-grams, are broadcast rather than shuffled. This does not affect scores.
    """

    max_depth: int = 3
    min_count: int = 5
    min_gain: float = 4.0
    smoothing: float = 20.0
    head_size: int = 1_000_000


@dataclass(frozen=True)
class HeadWords:
    """The most frequent ``words`` with their ``counts`` and ``hashes``. Symbol ids start at `_FIRST_WORD`."""

    words: pa.Array
    counts: np.ndarray
    hashes: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return the symbol id of each word, or `_RARE` if it is not a head word."""
        if self._index.is_unique:
            # Use the cached index: Arrow's lookup is much slower because it reindexes the head words on every call.
            encoded = words.dictionary_encode()
            matches = self._index.get_indexer(TokenizedTexts(encoded.dictionary).hashes)
            idx = pa.array(matches, pa.int32(), mask=matches < 0)
            idx = pc.if_else(
                pc.equal(self.words.take(idx), encoded.dictionary), idx, None
            ).take(encoded.indices)
        else:
            idx = pc.index_in(words, self.words)
        return idx.fill_null(_RARE - _FIRST_WORD).to_numpy() + _FIRST_WORD


@dataclass(frozen=True)
class Alphabet:
    """The frequent words, split into a broadcast ``head`` and an optional ``tail`` DataFrame (``word``, ``symbol``)."""

    head: Broadcast[HeadWords]
    tail: DataFrame | None

    def with_tail_words(self, texts: DataFrame) -> DataFrame:
        """Add a ``tail_words`` array column with the tail entries that occur in each row's ``text``."""
        if self.tail is None:
            return texts.withColumn(
                "tail_words", array().cast("array<struct<word: string, symbol: int>>")
            )
        head = self.head

        def extract_non_head_words(batch: pa.RecordBatch) -> Columns:
            tokenized = TokenizedTexts(pc.ascii_lower(batch["text"]))
            words = tokenized.strings()
            row_words = pa.table(
                {"row": batch["row"].take(tokenized.owners), "word": words}
            )
            row_words = row_words.filter(head.value.symbols(words) == _RARE)
            deduplicated = row_words.group_by(
                ["row", "word"], use_threads=False
            ).aggregate([])
            return [column.combine_chunks() for column in deduplicated.columns]

        indexed_df = materialize(texts.withColumn("row", monotonically_increasing_id()))
        tail_entries = (
            map_slices(
                indexed_df.select("row", "text"),
                extract_non_head_words,
                "row long, word string",
            )
            .join(self.tail, "word")
            .groupBy("row")
            .agg(collect_list(struct("word", "symbol")).alias("tail_words"))
        )
        return indexed_df.join(tail_entries.hint("shuffle_hash"), "row", "left").drop(
            "row"
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted variable-order language model.

    ``vocabulary`` holds every training ``word`` and its ``count``. ``denominator`` is the add-one smoothing
    denominator. ``weights`` are the `ContextTree.weights` of the tree built over ``alphabet``.
    """

    vocabulary: DataFrame
    train_texts: int
    train_tokens: int
    denominator: int
    alphabet: Alphabet
    weights: DataFrame
    head_size: int


def fit_language_model(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit the model on every row's full ``text``: count words, encode them as symbols, and build the context tree.

    A null text is treated as empty and contributes only an end token. A model fitted on no rows assigns
    probability 1 to every text.
    """
    spark = documents.sparkSession
    texts = documents.select(text_column())

    def tokenize(batch: pa.RecordBatch) -> Columns:
        return [TokenizedTexts(pc.ascii_lower(batch["text"])).strings()]

    def assign_symbol_ids() -> DataFrame:
        frequent_words = vocabulary.where(
            col("count") >= settings.min_count
        ).withColumn("all", lit(0))
        ranked_words = with_row_number(
            frequent_words, "rank", ["all"], [desc("count"), "word"]
        )
        return ranked_words.select(
            "word", "count", (col("rank") - 1 + _FIRST_WORD).cast("int").alias("symbol")
        )

    count_aggs = coalesce(F.sum("count"), lit(0)), count("*")
    vocabulary = materialize_with_cleanup(
        spark, lambda: count_keys(texts, tokenize, "word string")
    )
    n_words, vocab_size = vocabulary.agg(*count_aggs).first()
    n_texts = texts.count()
    denominator = n_words + n_texts + vocab_size + min(n_texts, 1) + 1

    symbol_table = materialize_with_cleanup(spark, assign_symbol_ids)
    n_frequent_words, frequent_vocab_size = symbol_table.agg(*count_aggs).first()
    in_head = col("symbol") < _FIRST_WORD + settings.head_size
    head_table = symbol_table.where(in_head).toArrow().sort_by("symbol")
    head_words = head_table["word"].combine_chunks()
    head = spark.sparkContext.broadcast(
        HeadWords(
            head_words,
            head_table["count"].to_numpy(),
            TokenizedTexts(head_words).hashes,
        )
    )
    alphabet = Alphabet(
        head,
        (
            symbol_table.where(~in_head)
            if frequent_vocab_size > settings.head_size
            else None
        ),
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return [encode(_encode_symbols(batch, head.value)[0])]

    def fit_tree_weights() -> DataFrame:
        rare_mass = (
            denominator - (n_texts + 1) - (n_frequent_words + frequent_vocab_size)
        )
        unigrams = symbol_table.select(
            "symbol", "count", (col("count") + 1).alias("mass")
        )
        for row in (
            (BOUNDARY, n_texts, n_texts + 1),
            (_RARE, n_words - n_frequent_words, rare_mass),
        ):
            unigrams = unigrams.union(
                spark.range(1, numPartitions=1).select(*map(lit, row))
            )
        probability = (col("mass") / denominator).alias("probability")
        tree = ContextTree(
            unigrams.select(
                symbol_string(col("symbol")).alias("string"), "count", probability
            )
        )
        encoded = materialize(
            map_slices(alphabet.with_tail_words(texts), encode_batch, "symbols binary")
        )
        max_order = settings.max_depth + 1
        counts = count_strings(
            encoded,
            max_order,
            settings.min_count,
            n_words + n_texts,
            min(2, max_order),
            unigrams,
        )
        frequent_ngrams = materialize(counts)
        for order in range(2, max_order + 1):
            ngrams = frequent_ngrams.where(length("string") == SYMBOL_BYTES * order)
            tree = tree.deepened(ngrams, settings.min_gain, settings.smoothing)
        return tree.weights()

    weights = materialize_with_cleanup(spark, fit_tree_weights)
    return LanguageModel(
        vocabulary,
        n_texts,
        n_words + n_texts,
        denominator,
        alphabet,
        weights,
        settings.head_size,
    )


def _encode_symbols(batch: pa.RecordBatch, head: HeadWords) -> tuple[Ragged, pa.Array]:
    """Return each text's symbol ids, wrapped in boundary symbols, and a list of its words that are not in ``head``."""
    tokenized = TokenizedTexts(pc.ascii_lower(batch["text"]))
    words = tokenized.strings()
    symbols = head.symbols(words)
    is_miss = symbols == _RARE
    misses = words.filter(is_miss)
    tail = batch["tail_words"].flatten()
    symbols[is_miss] = (
        tail.field("symbol")
        .take(pc.index_in(misses, tail.field("word")))
        .fill_null(_RARE)
        .to_numpy()
    )
    non_head_words = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(is_miss)[tokenized.offsets], pa.int32()), misses
    )
    return (
        Ragged(symbols, tokenized.offsets).started_with(BOUNDARY).ended_with(BOUNDARY),
        non_head_words,
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    The scores are the log10 probabilities of the full text under the unigram model and the context tree,
    respectively. A null text is treated as empty. Each row is scored independently, regardless of its id.
    """
    spark = documents.sparkSession
    head = model.alphabet.head
    n_texts = model.train_texts
    log_denominator = math.log10(model.denominator)

    def score_head_words(batch: pa.RecordBatch) -> Columns:
        """Encode each text, score its broadcast head words, and list the remaining words for the vocabulary join."""
        symbols, non_head_words = _encode_symbols(batch, head.value)
        counts = np.concatenate([[n_texts, 0], head.value.counts, [0]]).take(
            symbols.values, mode="clip"
        )
        counts[symbols.offsets[:-1]] = 0
        n_tokens = symbols.lengths - 1
        n_known = Ragged(counts > 0, symbols.offsets).sums()
        base_score = (
            Ragged(np.log10(counts + 1), symbols.offsets).sums(np.float64)
            - n_tokens * log_denominator
        )
        return (
            batch["doc_id"],
            n_tokens,
            n_known,
            base_score,
            non_head_words,
            encode(symbols),
        )

    def compute_scores() -> DataFrame:
        schema = "doc_id long, n_tokens long, n_known long, base_score double, other_words array<string>, symbols binary"
        scored_df = map_slices(
            model.alphabet.with_tail_words(select_id_and_text(documents)),
            score_head_words,
            schema,
        )
        indexed_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        )
        non_head_scores = (
            indexed_df.select("row", explode("other_words").alias("word"))
            .join(model.vocabulary, "word")
            .groupBy("row")
            .agg(
                count("*").alias("other_known"),
                F.sum(log10(col("count") + 1)).alias("other_score"),
            )
        )
        weight_sums = sum_weights(indexed_df, model.weights, model.head_size)
        base_score = col("base_score") + coalesce("other_score", lit(0.0))
        joined_df = indexed_df.join(non_head_scores, "row", "left").join(
            weight_sums, "row", "left"
        )
        return joined_df.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("other_known", lit(0))).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("weight")).alias("score"),
        )

    return materialize_with_cleanup(spark, compute_scores)
