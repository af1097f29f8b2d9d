"""A probabilistic suffix tree over integer symbols (Ron, Singer and Tishby, "The power of amnesia", 1996).

The root is a unigram model. Each level below it extends frequent contexts by one preceding symbol. A context is
retained only if its next-symbol distribution diverges enough from that of its suffix; otherwise it backs off to
the suffix. Each symbol of a text is therefore scored using the longest retained suffix of its history.

The levels grow with the corpus, so they are stored as DataFrames. See `symbol_strings` for the n-gram encoding.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    log,
    log10,
    substring,
    try_divide,
    when,
)

from claimtrail.llm.symbol_strings import SYMBOL_BYTES, symbol_string
from claimtrail.sources.storage import materialize

BOUNDARY = 0


@dataclass(frozen=True)
class NgramLevel:
    """The frequent n-grams of one order, each consisting of a context and the next symbol.

    ``listed`` holds each n-gram (``string``), its ``count`` and the lower-order probability of its last symbol
    (``inherited``). ``contexts`` holds each lower-order n-gram that carries a weight (``context``), its count
    (``seen``) and its own ``lift``. Retained contexts also have a pseudocount (``prior``) and a ``backoff`` weight.
    After a retained context, an unlisted symbol gets its lower-order probability multiplied by ``backoff``.
    """

    listed: DataFrame
    contexts: DataFrame

    @property
    def retained(self) -> DataFrame:
        """The contexts retained after pruning."""
        return self.contexts.dropna(subset="backoff").drop("lift")

    def predictions(self) -> DataFrame:
        """Return each listed n-gram with the conditional ``probability`` and ``lift`` of its last symbol.

        The lift is the log10 ratio of that probability to the backoff estimate, or null if the context was pruned.
        """
        context = substring("string", 1, length("string") - SYMBOL_BYTES)
        smoothed = (col("count") + col("prior") * col("inherited")) / (
            col("seen") + col("prior")
        )
        lift = log10(smoothed / (col("inherited") * col("backoff")))
        joined_df = self.listed.join(self.retained, context == col("context"), "left")
        probability = coalesce(smoothed, "inherited")
        return joined_df.select(
            "string", "count", probability.alias("probability"), lift.alias("lift")
        )


@dataclass(frozen=True)
class ContextTree:
    """A unigram ``root`` (columns ``string``, ``count`` and ``probability``) and the higher-order ``levels``.

    A text is a sequence of symbols that starts and ends with `BOUNDARY`. The leading boundary is not predicted.
    """

    root: DataFrame
    levels: tuple[NgramLevel, ...] = ()

    def deepened(
        self, ngrams: DataFrame, min_gain: float, smoothing: float
    ) -> "ContextTree":
        """Return a tree with one more level, built from the frequent next-order n-grams (``string``, ``count``).

        A context is retained if its count times its Kullback-Leibler divergence from its suffix exceeds ``min_gain``
        nats per listed symbol. Counts are smoothed towards the suffix distribution with ``smoothing`` pseudocounts
        per listed symbol.
        """
        parent_level = materialize(self._deepest()) if self.levels else self._deepest()
        n_bytes = SYMBOL_BYTES * (len(self.levels) + 1)
        context = substring("string", 1, n_bytes)
        suffix = substring("string", SYMBOL_BYTES + 1, n_bytes)
        suffixes = parent_level.select(
            col("string").alias("suffix"), col("probability").alias("inherited")
        )
        listed = materialize(
            ngrams.join(suffixes, suffix == col("suffix")).drop("suffix")
        )

        count = col("count")
        context_count = col("seen")
        context_stats = listed.groupBy(context.alias("context")).agg(
            F.count("*").alias("symbols"),
            F.sum(count).alias("count"),
            F.sum("inherited").alias("inherited"),
            F.sum(count * log(count / col("inherited"))).alias("log_ratios"),
        )
        residual_count = context_count - count
        residual_prob = greatest(1 - col("inherited"), lit(1e-12))
        gain = col("log_ratios") - count * log(context_count)
        gain += residual_count * log(
            try_divide(greatest(residual_count, lit(1)), context_count * residual_prob)
        )
        prior = smoothing * (col("symbols") + 1)
        backoff = (residual_count / residual_prob + prior) / (context_count + prior)
        is_retained = gain > min_gain * col("symbols")
        smoothing_cols = when(is_retained, prior).alias("prior"), when(
            is_retained, backoff
        ).alias("backoff")
        contexts = (
            parent_level.select(
                col("string").alias("context"), count.alias("seen"), "lift"
            )
            .join(context_stats, "context", "left")
            .where(is_retained | col("lift").isNotNull())
            .select("context", "seen", "lift", *smoothing_cols)
        )
        return ContextTree(
            self.root, (*self.levels, NgramLevel(listed, materialize(contexts)))
        )

    def _deepest(self) -> DataFrame:
        """Return `NgramLevel.predictions` for the last level, or the root in the same schema if there are no levels."""
        if self.levels:
            return self.levels[-1].predictions()
        return self.root.withColumn("lift", lit(None).cast("double"))

    def weights(self) -> DataFrame:
        """Return the ``string``, ``count`` and ``weight`` of the retained contexts and their listed n-grams.

        Summing the weights over all occurrences in a text gives its log10 likelihood ratio between the tree and the
        root. A context contributes its log backoff, which a listed n-gram cancels and replaces with its own estimate.
        """
        weights = (
            self._deepest()
            .dropna(subset="lift")
            .select("string", "count", col("lift").alias("weight"))
        )
        # Halve the boundary's log backoff: it occurs twice per text, but only the first occurrence is a context.
        scale = when(col("context") == symbol_string(lit(BOUNDARY)), 0.5).otherwise(1.0)
        weight = coalesce("lift", lit(0.0)) + coalesce(
            scale * log10("backoff"), lit(0.0)
        )
        for level in self.levels:
            weights = weights.union(level.contexts.select("context", "seen", weight))
        return weights
