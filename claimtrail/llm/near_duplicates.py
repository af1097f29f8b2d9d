"""Near-duplicate detection with MinHash LSH, verifying every match against the full shingle sets.

1. Documents with identical shingle sets are deduplicated. Only the one with the lowest id moves to the next step.
2. In each LSH bucket, every member is compared with the hub, the document with the lowest id. This star graph has one
   edge per member instead of one per pair, and candidate pairs produced by several bands are compared only once.
3. A star can only miss a match if the bucket's other members end up in different connected components. Only those
   buckets are searched further, in tiles of bounded size, where each member outside the largest component in turn
   becomes the centre of a star.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimtrail.llm.batches import Columns, map_groups, map_slices
from claimtrail.llm.frames import left_join_as_struct, select_id_and_text
from claimtrail.llm.ragged import Ragged
from claimtrail.llm.sketches import compute_lsh_buckets, build_shingle_sets
from claimtrail.relational.components import label_components_by_min_node
from claimtrail.relational.lookups import join_lookup
from claimtrail.sources.storage import materialize, materialize_with_cleanup

_EDGE_SCHEMA = "node long, neighbour long"


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``. With the defaults,
    this false negative rate is 2 in 100,000 at the threshold. A tile holds two blocks of about ``block_shingles``
    shingles each.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 5
    block_shingles: int = 1 << 18

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, given their intersection and set sizes."""
        return (overlaps > 0) & (
            100 * overlaps >= self.min_percent * (sizes + other_sizes - overlaps)
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Return each document's id, shingle count, shingle set digest and LSH buckets."""
        sets = build_shingle_sets(batch["text"], self.shingle_words)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        buckets = compute_lsh_buckets(sets, self.bands, self.band_rows).reshape(-1)
        return (
            batch["doc_id"],
            sets.lengths,
            digests,
            Ragged(buckets, np.arange(len(sets) + 1) * self.bands).to_lists(),
        )

    def confirm(self, edges: pa.RecordBatch) -> Columns:
        """Return the id pairs of the candidate edges whose texts meet the Jaccard threshold."""
        sets, hub_sets = (
            build_shingle_sets(edges[column], self.shingle_words)
            for column in ("text", "hub_text")
        )
        overlaps = np.array(
            [
                len(np.intersect1d(doc, hub, assume_unique=True))
                for doc, hub in zip(sets, hub_sets)
            ]
        )
        return (
            edges.select(["doc_id", "hub"])
            .filter(self.links(overlaps, sets.lengths, hub_sets.lengths))
            .columns
        )

    def search_tile(self, tile: pa.RecordBatch) -> Columns:
        """Compare each centre with every document in the tile and return only the edges that merge two components."""
        sets = build_shingle_sets(tile["text"], self.shingle_words)
        shingle_ids, unique_shingles = pd.factorize(sets.values)
        encoded_sets = Ragged(shingle_ids, sets.offsets)
        sizes = sets.lengths
        labels, edges = np.array(tile["component"]), []
        for centre in np.flatnonzero(tile["is_centre"]):
            if (labels == labels[centre]).all():
                break
            in_centre = np.zeros(len(unique_shingles), bool)
            in_centre[encoded_sets[centre]] = True
            overlaps = Ragged(in_centre[shingle_ids], sets.offsets).sums()
            matched_labels = np.unique(
                labels[
                    self.links(overlaps, sizes, sizes[centre])
                    & (labels != labels[centre])
                ]
            )
            edges += [(labels[centre], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[centre]
        return np.array(edges, np.int64).reshape(-1, 2).T


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in the connected component) and ``kept`` per row.

    A text that is null or has no words has no shingles and never matches. Rows with the same ``doc_id`` are treated
    as copies of one document. A row with a null ``doc_id`` never matches and is always kept.
    """
    texts = select_id_and_text(documents)

    def assign_components() -> DataFrame:
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        sketches = materialize(map_slices(texts, settings.sketch, schema))
        valid_df = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        canonical_ids = valid_df.groupBy("digest").agg(
            F.min("doc_id").alias("original")
        )
        id_mapping = join_lookup(valid_df, canonical_ids, ["digest"]).select(
            "doc_id", "original"
        )
        duplicates = materialize(id_mapping.where("doc_id > original"))
        components = _cluster_distinct_documents(
            valid_df.join(duplicates, "doc_id", "left_anti"), texts, settings
        )

        nodes = sketches.select("doc_id", "n_shingles").join(
            duplicates.groupBy("doc_id").min("original"), "doc_id", "left"
        )
        labelled = nodes.withColumn("node", coalesce("min(original)", "doc_id")).join(
            components, "node", "left"
        )
        component_id = coalesce("component", "node")
        is_canonical = component_id.eqNullSafe(col("doc_id"))
        return labelled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        )

    return materialize_with_cleanup(documents.sparkSession, assign_components)


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``documents``, keeping the lowest id in each group found by `find_near_duplicate_groups`."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, settings)
        .where(~col("kept"))
        .select("doc_id")
    )
    joined_df, match_col = left_join_as_struct(documents, duplicate_ids, col("doc_id"))
    return joined_df.where(col(match_col).isNull()).drop(match_col)


def _cluster_distinct_documents(
    sketches: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that matches a document with a different shingle set."""
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    hubs = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), count("*").alias("size"))
        .where("size > 1")
    )
    members = materialize(
        join_lookup(entries, hubs, ["bucket"], "inner").where("doc_id > hub")
    )
    edges = materialize(members.select("doc_id", "hub").distinct())
    candidate_ids = edges.select(
        explode(array("doc_id", "hub")).alias("doc_id")
    ).distinct()
    # Avoid a broadcast: these ids grow with the corpus, and Spark would estimate their size from the unexploded edges.
    candidates = materialize(
        texts.join(candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    )

    # Join the member text first, so that AQE sees the true size of a skewed hub's partition and splits it.
    text_pairs = edges.join(candidates, "doc_id").join(
        candidates.toDF("hub", "hub_text"), "hub"
    )
    verified_edges = materialize(map_slices(text_pairs, settings.confirm, _EDGE_SCHEMA))
    components = label_components_by_min_node(verified_edges)

    tiles = _tile_unresolved_buckets(
        members.where("size > 2"), components, settings.block_shingles
    ).join(candidates, "doc_id")
    tile_edges = materialize(
        map_groups(
            tiles, ["bucket", "row", "column"], settings.search_tile, _EDGE_SCHEMA
        )
    )
    if tile_edges.isEmpty():
        return components
    return label_components_by_min_node(
        components.toDF("node", "neighbour").unionByName(tile_edges)
    )


def _tile_unresolved_buckets(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign the members of each bucket that still spans multiple components to comparison tiles.

    Minor components (all but the bucket's largest) are hashed into the first blocks, and the main component into the
    rest. Each minor block is a ``row`` paired with itself and every later block, so the main component is never
    compared with itself, regardless of its size.
    """
    labels = components.toDF("doc_id", "component")
    labelled = members.join(labels, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    component_sizes = labelled.groupBy("bucket", "component").agg(
        F.sum("n_shingles").alias("shingles")
    )
    bucket_layouts = component_sizes.groupBy("bucket").agg(
        F.max(struct("shingles", "component"))["component"].alias("largest"),
        ceil((F.sum("shingles") - F.max("shingles")) / block_shingles).alias(
            "stray_blocks"
        ),
        ceil(F.max("shingles") / block_shingles).alias("other_blocks"),
    )
    n_minor, n_main, block, paired_block = map(
        col, ("stray_blocks", "other_blocks", "block", "partner")
    )
    is_minor = col("component") != col("largest")
    salt = xxhash64("doc_id")
    return (
        join_lookup(labelled, bucket_layouts.where(n_minor > 0), ["bucket"], "inner")
        .withColumn(
            "block",
            when(is_minor, pmod(salt, n_minor)).otherwise(n_minor + pmod(salt, n_main)),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), when(is_minor, n_minor + n_main).otherwise(n_minor) - 1
                )
            ),
        )
        .select(
            "doc_id",
            "component",
            "bucket",
            least(block, paired_block).alias("row"),
            greatest(block, paired_block).alias("column"),
            (block <= paired_block).alias("is_centre"),
        )
    )
