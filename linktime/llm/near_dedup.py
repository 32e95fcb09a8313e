"""Near-duplicate detection using connected components of the ``minhash`` similarity graph.

Document pairs are never materialized as rows, and LSH bucket sizes are not capped:

1. Select candidates: documents that share a band with a different document. Only candidate texts
   are shuffled.
2. Partition candidates into *families*, keyed by the minimum document hash in their buckets, and
   split large families into *blocks* that fit in one task. Cluster each block, then repeat on the
   cluster representatives across blocks. Work is linear even for a huge near-duplicate cluster.
3. Resolve the remaining buckets. A bucket is resolved if its documents are connected or have been
   compared in a single block. Otherwise, compare each block that has a document outside the
   bucket's largest cluster with every block in that bucket.

Hash and label tables are counted and broadcast only if they are small. Otherwise the joins fall
back to a shuffle, with the same result.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from linktime.functions.draws import hash_randint
from linktime.llm.documents import (
    select_retained_documents,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from linktime.llm.minhash import MinHashConfig, merge_labels, compute_signatures
from linktime.network.contraction import connected_components
from linktime.operators.skew import fits_broadcast, apply_join_hint
from linktime.sources.scratch import WorkFolder, materialize

BLOCK_BYTES = 2 * 1024 * 1024

# Approximate bounds on the number of documents per block, regardless of document length.
_MAX_BLOCK_DOCUMENTS = 1024
_MIN_BLOCK_DOCUMENTS = 8

# Maximum row width of the hash and label tables, in 64-bit values.
_LABEL_ROW_WIDTH = 12


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    of its ids are null. The document with that id is marked ``kept``, with ties broken by lowest
    text hash. Identical rows get the same result. A text that is null or has no words forms its own
    component, and empty input returns no rows. ``block_bytes`` does not affect the result.
    """
    with WorkFolder(docs.sparkSession, "near-duplicates") as work:
        signatures = work.save(compute_signatures(docs, config))
        nodes = signatures.filter(col("n_shingles") > 0)
        buckets = _find_candidate_buckets(nodes, work)
        families = work.save(
            buckets.groupBy("node").agg(F.min("lowest").alias("family"))
        )
        can_broadcast = fits_broadcast(families, _LABEL_ROW_WIDTH)
        candidates = _with_texts(
            nodes.join(apply_join_hint(families, can_broadcast), "node"), docs, work
        )
        labeler = _ComponentLabeler(
            candidates, can_broadcast, config, block_bytes, work
        )
        labels = labeler.link_open_buckets(buckets, labeler.link_families()).select(
            "node", "label"
        )
        labeled = signatures.join(
            apply_join_hint(labels, can_broadcast), "node", "left"
        ).select("row_key", "n_shingles", coalesce("label", "node").alias("label"))
        doc_labels = materialize(labeled, "near-duplicates")

    key = col("row_key")
    null_ids_last = struct(key["doc_id"].isNull(), key)
    representatives = (
        doc_labels.filter(col("n_shingles") > 0)
        .groupBy("label")
        .agg(min_by(key, null_ids_last).alias("leader"), F.count("*").alias("rows"))
        .filter(col("rows") > 1)
        .select("label", "leader")
    )
    representative_key = coalesce("leader", key)
    return doc_labels.join(
        _broadcast_if_small(materialize(representatives, "group-leaders")),
        "label",
        "left",
    ).select(
        "row_key.doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == key).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, with all columns unchanged."""
    return select_retained_documents(docs, find_near_duplicates(docs, config))


def _find_candidate_buckets(nodes: DataFrame, work: WorkFolder) -> DataFrame:
    """Return ``band``, ``node`` and the band's ``lowest`` hash for bands shared by distinct nodes.

    Here and below, aggregates are materialized before being joined back, because adaptive query
    execution (AQE) only splits a skewed join if both sides come directly from a shuffle.
    """
    node_bands = nodes.select("node", xxhash64("node").alias("tag"), "bands").select(
        "node", "tag", explode("bands").alias("band")
    )
    hash_ranges = node_bands.groupBy("band").agg(
        F.min("tag").alias("lowest"), F.max("tag").alias("highest")
    )
    shared_bands = work.save(
        hash_ranges.filter(col("lowest") != col("highest")).drop("highest")
    )
    return work.save(
        node_bands.drop("tag").join(_broadcast_if_small(shared_bands), "band")
    )


def _with_texts(nodes: DataFrame, docs: DataFrame, work: WorkFolder) -> DataFrame:
    """Deduplicate nodes and attach a representative ``text`` and its size in ``bytes``."""
    distinct_nodes = work.save(nodes.dropDuplicates(["node"]))
    texts = filter_by_row_keys(docs, distinct_nodes).select(
        row_key(docs), text_or_empty(docs)
    )
    joined = texts.dropDuplicates(["row_key"]).join(distinct_nodes, "row_key")
    return work.save(joined.withColumn("bytes", octet_length("text")))


@dataclass(frozen=True)
class _ComponentLabeler:
    """Assigns each candidate a ``label``. Candidates with the same label are always connected.

    If ``are_few`` is true, any label table with at most one row per candidate can be broadcast.
    """

    candidates: DataFrame
    are_few: bool
    similarity: MinHashConfig
    block_bytes: int
    work: WorkFolder

    def link_families(self) -> DataFrame:
        """Cluster each family (step 2) and return each candidate's label and initial ``block``."""
        assignments, max_blocks = self._in_blocks(self.candidates, ["family"])
        labels = assignments.withColumn("label", col("node"))
        while max_blocks:
            tiles = assignments.withColumns(
                {"tile": col("block"), "label": col("node")}
            )
            merges = self.work.save(self._merges(tiles))
            labels = self._relabelled(labels, merges)
            if max_blocks == 1:
                break
            merged_nodes = self._side(merges.select(col("label").alias("node")))
            representatives = assignments.filter(col("blocks") > 1).join(
                merged_nodes, "node", "left_anti"
            )
            representatives = representatives.withColumn("blocks_before", col("blocks"))
            assignments, _ = self._in_blocks(
                representatives, ["family", "blocks_before"]
            )
            # If its block count stops halving, a family is not near-duplicates; defer it to step 3.
            assignments = assignments.filter(2 * col("blocks") <= col("blocks_before"))
            max_blocks = assignments.agg(F.max("blocks")).first()[0]
        return self.work.save(labels)

    def link_open_buckets(self, buckets: DataFrame, labels: DataFrame) -> DataFrame:
        """Resolve the remaining buckets (step 3) so that each component has exactly one label."""
        labeled = buckets.join(self._side(labels), "node")
        unresolved_bands, count = self.work.save_and_count(
            _find_unresolved_bands(labeled)
        )
        if not count:
            return labels
        entries = labeled.join(_broadcast_if_small(unresolved_bands), "band")
        outside_largest = (col("label") != col("largest")).alias("outside")
        entries = self.work.save(
            entries.select(
                "band", "node", "label", "bytes", "largest", "size", outside_largest
            )
        )
        any_outside = bool_or("outside").alias("outside")
        # Co-locate nodes that share buckets with the same large cluster to limit block comparisons.
        dominant_label = max_by("largest", struct("size", "largest")).alias("nearby")
        nodes = self.work.save(
            entries.groupBy("node", "label", "bytes").agg(any_outside, dominant_label)
        )
        assignments, _ = self._in_blocks(nodes, ["nearby", "outside"], "label")

        band_blocks = entries.join(
            self._side(assignments.select("node", "block")), "node"
        )
        band_blocks = self.work.save(
            band_blocks.groupBy("band", "block").agg(any_outside)
        )
        tiles = (
            band_blocks.filter("outside")
            .select("band", col("block").alias("visitor"))
            .join(band_blocks, "band")
            .select(array_distinct(sort_array(array("visitor", "block"))).alias("tile"))
            .distinct()
            .select("tile", explode("tile").alias("block"))
            .join(self._side(assignments), "block")
        )
        merges, count = self.work.save_and_count(self._merges(self.work.save(tiles)))
        if not count:
            return labels
        components = connected_components(merges.toDF("from_node", "to_node"))
        return self._relabelled(
            labels, components.select("node", "label").toDF("label", "merged")
        )

    def _in_blocks(
        self, nodes: DataFrame, group_cols: list[str], *extra_cols: str
    ) -> tuple[DataFrame, int | None]:
        """Hash-partition each group into blocks; return the assignments and maximum block count."""
        weight = least(
            col("bytes") / self.block_bytes + 1 / _MAX_BLOCK_DOCUMENTS,
            lit(1 / _MIN_BLOCK_DOCUMENTS),
        )
        block_counts = self.work.save(
            nodes.groupBy(group_cols).agg(ceil(F.sum(weight)).alias("blocks"))
        )
        block_id = xxhash64(*group_cols, hash_randint(col("blocks"), 0, "node"))
        joined = nodes.select("node", "bytes", *group_cols, *extra_cols).join(
            self._side(block_counts), group_cols
        )
        return self.work.save_and_measure(
            joined.withColumn("block", block_id), F.max("blocks")
        )

    def _merges(self, tiles: DataFrame) -> DataFrame:
        """Compare the texts in each ``tile`` (one or two blocks) and return the labels to merge."""
        config = self.similarity
        min_estimate = self.similarity.lowest_estimate

        def merge_tile_labels(tile: pa.Table) -> pa.Table:
            return merge_labels(tile, config, min_estimate)

        texts = self.candidates.select("node", "signature", "bands", "text")
        tile_texts = texts.join(
            _broadcast_if_small(tiles.select("tile", "block", "label", "node")), "node"
        )
        return tile_texts.groupBy("tile").applyInArrow(
            merge_tile_labels, "label binary, merged binary"
        )

    def _relabelled(self, labels: DataFrame, merges: DataFrame) -> DataFrame:
        joined = labels.join(self._side(merges), "label", "left")
        return joined.withColumn("label", coalesce("merged", "label")).drop("merged")

    def _side(self, per_candidate_df: DataFrame) -> DataFrame:
        return apply_join_hint(per_candidate_df, self.are_few)


def _find_unresolved_bands(entries: DataFrame) -> DataFrame:
    """Return bands spanning multiple labels and blocks, with the ``largest`` label and its ``size``."""
    label_stats = entries.groupBy("band", "label").agg(
        F.count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bands = label_stats.groupBy("band").agg(
        max_by("label", struct("size", "label")).alias("largest"),
        F.max("size").alias("size"),
        ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    return bands.filter("is_open").drop("is_open")


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return apply_join_hint(
        materialized_df, fits_broadcast(materialized_df, _LABEL_ROW_WIDTH)
    )
