"""Cluster near-duplicate documents using banded DartMinHash signatures and exact comparisons.

Two texts are linked when the weighted Jaccard similarity of their word shingles reaches a threshold,
and a cluster (or class) is a connected component of these links. No bucket is truncated or expanded
into all of its pairs:

1. Texts with identical shingles are deduplicated, keeping the lowest id.
2. Every member of an LSH bucket is compared with one leader, which resolves most buckets.
3. Documents in unresolved buckets, such as those that only share boilerplate, are regrouped by prefix
   filtering on their rarest shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008). This loses no links and leaves most documents with no candidates. The rest are
   compared with a growing number of leaders until each bucket is one cluster or has no leaders left.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from offerrank.llm.arrays import to_list_array, slice_by_size
from offerrank.llm.dart_minhash import WeightedSets, band_keys
from offerrank.llm.rows import (
    get_texts_by_id,
    broadcast_or_shuffle_join,
    deduplicate_by_key,
)
from offerrank.llm.runtime import Batches, map_batches, stores_result
from offerrank.llm.words import (
    TEXT_CHUNK_BYTES,
    as_strings,
    byte_lengths,
    iter_text_chunks,
)
from offerrank.operators.graph import connected_components
from offerrank.operators.joins import join_salted
from offerrank.operators.skew import HotKeys
from offerrank.sources.storage import materialize

_SKETCH_SCHEMA = "doc_id bigint, content binary, size bigint, bands array<bigint>"
_SHINGLE_SCHEMA = "doc_id bigint, size bigint, bucket bigint"
_LEADER_GROWTH = 8
# Keeps a pair that lies exactly on the threshold from being filtered out by rounding.
_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingling, similarity and LSH settings.

    With the default bands, a pair at similarity 0.8 shares no bucket with probability 3 in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    seed: int = 0


@stores_result
def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings | None = None
) -> DataFrame:
    """Return one row per `doc_id` with `class_id` (its cluster's lowest id) and `is_duplicate` (the ids differ).

    Case and whitespace differences are ignored. Texts without words form one cluster, and each null
    text forms its own. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    settings = settings or NearDuplicateSettings()
    texts = get_texts_by_id(docs)
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, settings), _SKETCH_SCHEMA)
    )
    content_groups = sketches.groupBy("content").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    sketches = broadcast_or_shuffle_join(
        sketches,
        materialize(content_groups.where("n > 1").drop("n")),
        "content",
        "left",
    )
    sketches = sketches.withColumn("original", coalesce("original", "doc_id"))

    roots = _cluster_candidates(
        _get_bucket_followers(sketches.where("doc_id = original")), texts, settings
    )
    min_ids = materialize(roots.groupBy("root").agg(F.min("doc_id").alias("class_id")))
    clusters = materialize(
        broadcast_or_shuffle_join(roots, min_ids, "root").select(
            col("doc_id").alias("original"), "class_id"
        )
    )
    class_id = coalesce("class_id", "original")
    return broadcast_or_shuffle_join(sketches, clusters, "original", "left").select(
        "doc_id",
        class_id.alias("class_id"),
        (class_id != col("doc_id")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings | None = None
) -> DataFrame:
    """Keep the lowest-id row of each cluster from `near_duplicate_classes`, with all its columns."""
    docs = deduplicate_by_key(docs)
    duplicates = (
        near_duplicate_classes(docs, settings).where("is_duplicate").select("doc_id")
    )
    return broadcast_or_shuffle_join(docs, duplicates, "doc_id", "left_anti").to(
        docs.schema
    )


def _get_bucket_followers(sketches: DataFrame) -> DataFrame:
    """Return each bucket's non-leader members. The `leader` is the shortest text, the likeliest to match them all."""
    members = sketches.select("doc_id", "size", explode("bands").alias("bucket"))
    sort_key = shiftleft("size", 32) + F.hash("doc_id")
    buckets = members.groupBy("bucket").agg(
        min_by("doc_id", sort_key).alias("leader"), count("*").alias("n")
    )
    with_leader = broadcast_or_shuffle_join(
        members.drop("size"), materialize(buckets.where("n > 1").drop("n")), "bucket"
    )
    return materialize(with_leader.where("doc_id != leader"))


def _cluster_candidates(
    followers: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Map each `doc_id` in a shared bucket to the `root` of its cluster."""
    pairs = materialize(followers.select("leader", "doc_id").distinct())
    candidate_ids = materialize(
        pairs.select(explode(array("leader", "doc_id")).alias("doc_id")).distinct()
    )
    texts = materialize(
        broadcast_or_shuffle_join(texts, candidate_ids, "doc_id", "left_semi")
    )
    roots = candidate_ids.withColumn("root", col("doc_id"))
    roots = _merge_similar(
        pairs.selectExpr("*", "leader AS one", "doc_id AS other"),
        roots,
        texts,
        settings,
    )

    unresolved_ids = (
        _filter_multi_cluster_buckets(followers.drop("leader"), roots)
        .select("doc_id")
        .distinct()
    )
    members = _build_prefix_filter_buckets(
        texts.join(unresolved_ids, "doc_id", "left_semi"), settings
    )
    leaders_per_bucket = _LEADER_GROWTH
    while not (
        members := _choose_leaders(
            _filter_multi_cluster_buckets(members, roots), leaders_per_bucket
        )
    ).isEmpty():
        pairs = materialize(_build_leader_pairs(members, settings.threshold))
        roots = _merge_similar(pairs, roots, texts, settings)
        members = members.where(~col("leads")).drop("leads", "root")
        leaders_per_bucket *= _LEADER_GROWTH
    return roots


def _merge_similar(
    pairs: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Compare each (`leader`, `doc_id`) pair and merge the roots (`one`, `other`) of those that are similar."""
    text_pairs = _join_pair_texts(pairs, texts).select(
        "one", "other", "text", "leader_text"
    )
    edges = materialize(
        map_batches(
            text_pairs,
            partial(_filter_similar_pairs, settings),
            "one bigint, other bigint",
        )
    )
    if edges.isEmpty():
        return roots
    components = materialize(connected_components(edges).toDF("root", "merged"))
    root = coalesce("merged", "root").alias("root")
    return materialize(
        broadcast_or_shuffle_join(roots, components, "root", "left").select(
            "doc_id", root
        )
    )


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each pair's `text` and `leader_text`. Hot leader keys are salted to spread their pairs across tasks."""
    hot_keys = HotKeys.find(pairs, ["leader"])
    return join_salted(
        pairs.join(texts, "doc_id"),
        texts.toDF("leader", "leader_text"),
        "leader",
        hot_keys,
    )


def _filter_multi_cluster_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each member's `root` and keep only the buckets that span more than one cluster."""
    members = materialize(broadcast_or_shuffle_join(members, roots, "doc_id"))
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .where("mixed")
    )
    return broadcast_or_shuffle_join(
        members, materialize(mixed_buckets.drop("mixed")), "bucket", "left_semi"
    )


def _build_prefix_filter_buckets(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign each text a `bucket` for every shingle that could be the rarest it shares with a similar text.

    `rest` is the suffix length from that shingle, with shingles ordered rare to common. `can_lead` is true
    if that suffix is long enough to match a text of equal size, which the shorter text of a similar pair needs.
    """
    shingles = map_batches(
        materialize(texts), partial(_explode_shingles, settings), _SHINGLE_SCHEMA
    )
    shared_shingles = materialize(
        shingles.groupBy("bucket").count().where(col("count") > 1)
    )
    suffix_length = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    )
    threshold = settings.threshold * _TOLERANCE_FACTOR
    suffix_fraction = col("rest") / col("size")
    return (
        shingles.join(shared_shingles, "bucket")
        .select("bucket", "doc_id", "size", suffix_length.alias("rest"))
        .where(suffix_fraction >= threshold)
        .withColumn("can_lead", suffix_fraction >= 2 * threshold / (1 + threshold))
    )


def _choose_leaders(members: DataFrame, leaders_per_bucket: int) -> DataFrame:
    """Flag each bucket's leaders in `leads`, and drop buckets with no eligible member.

    The leaders are the eligible member with the largest suffix fraction and about `leaders_per_bucket` sampled ones.
    """
    uniform = pmod(xxhash64("doc_id", lit(leaders_per_bucket)), lit(1 << 30)) / (
        1 << 30
    )
    representative = max_by("doc_id", struct(col("rest") / col("size"), "doc_id"))
    bucket_stats = (
        members.where("can_lead")
        .groupBy("bucket")
        .agg(representative.alias("typical"), count("*").alias("n"))
    )
    is_leader = col("can_lead") & (
        (col("doc_id") == col("typical")) | (uniform * col("n") < leaders_per_bucket)
    )
    with_stats = broadcast_or_shuffle_join(members, materialize(bucket_stats), "bucket")
    return materialize(with_stats.select(*members.columns, is_leader.alias("leads")))


def _build_leader_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each leader with the bucket members from other clusters that can still reach the minimum overlap."""
    leaders = members.where("leads").selectExpr(
        "bucket",
        "doc_id AS leader",
        "root AS one",
        "size AS leader_size",
        "rest AS leader_rest",
    )
    min_overlap = (col("size") + col("leader_size")) * (
        _TOLERANCE_FACTOR * threshold / (1 + threshold)
    )
    return (
        members.join(leaders, "bucket")
        .where(
            (col("root") != col("one")) & (least("rest", "leader_rest") >= min_overlap)
        )
        .selectExpr("leader", "doc_id", "one", "root AS other")
        .distinct()
    )


def _compute_sketches(settings: NearDuplicateSettings, batches: Batches) -> Batches:
    for batch in batches:
        for chunk, texts in iter_text_chunks(batch["text"]):
            sets = WeightedSets.of_shingles(texts, settings.shingle_words)
            has_shingles = sets.lengths > 0
            is_null = batch["text"][chunk].is_null().to_numpy(zero_copy_only=False)
            signatures = sets.signatures(
                settings.bands * settings.band_size, settings.seed
            )[has_shingles]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "content": pa.array(
                        [digest.tobytes() for digest in sets.digests()],
                        pa.binary(),
                        mask=is_null,
                    ),
                    "size": sets.totals(),
                    "bands": to_list_array(
                        band_keys(signatures, settings.bands).reshape(-1),
                        has_shingles * settings.bands,
                    ),
                }
            )


def _explode_shingles(settings: NearDuplicateSettings, batches: Batches) -> Batches:
    for batch in batches:
        for chunk, texts in iter_text_chunks(batch["text"]):
            sets = WeightedSets.of_shingles(texts, settings.shingle_words)
            sizes = sets.totals()
            ids = batch["doc_id"][chunk].to_numpy()
            doc_columns = {
                "doc_id": np.repeat(ids, sizes),
                "size": np.repeat(sizes, sizes),
            }
            yield pa.record_batch(doc_columns | {"bucket": sets.units().view(np.int64)})


def _filter_similar_pairs(settings: NearDuplicateSettings, batches: Batches) -> Batches:
    for batch in batches:
        text_columns = batch["text"], batch["leader_text"]
        for chunk in slice_by_size(
            sum(map(byte_lengths, text_columns)), TEXT_CHUNK_BYTES
        ):
            doc_sets, leader_sets = (
                WeightedSets.of_shingles(
                    as_strings(column[chunk]), settings.shingle_words
                )
                for column in text_columns
            )
            yield batch[chunk].select(["one", "other"]).filter(
                doc_sets.similarities(leader_sets) >= settings.threshold
            )
