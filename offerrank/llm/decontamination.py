"""Detection of benchmark contamination in documents, using only DataFrame functions.

A single pass over the documents looks up anchor shingles, chosen per item so that any span reaching the
threshold must contain one (prefix filtering). Only the candidate regions (`stretches`) around these
anchors are processed further, not the full documents.

Items are bucketed into classes by length, each with its own window size. Windows of the item's class
slide over each region, and their SimHash fingerprints are joined with those of the items. Region
windows advance by a stride while items are fingerprinted at every offset, so a verbatim copy always
has a window at Hamming distance 0. Each hit gives a candidate span for the whole item. An edit can push
every window outside the radius, so spans that share enough shingles with the item are also candidates.
All candidates are verified by exact similarity, so the result depends on neither stride nor radius.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerrank.llm.rows import broadcast_or_shuffle_join
from offerrank.llm.runtime import stores_result
from offerrank.llm.simhash import (
    KEYS_PER_FINGERPRINT,
    MAX_VOTES,
    join_within_hamming_radius,
    with_fingerprint,
)
from offerrank.operators.joins import union_by_name
from offerrank.sources.storage import materialize

# (window, stride) per class, in shingles. An item uses the last class for which it contains a full window
# at every phase of the stride. Items much longer than the largest window can match on any of their parts.
_WINDOW_CLASSES = (
    (1, 1),
    (3, 2),
    (5, 2),
    (7, 3),
    (11, 4),
    (15, 5),
    (23, 7),
    (MAX_VOTES, 9),
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for benchmark matching.

    `radius` is a Hamming distance between 64-bit fingerprints. An index with more than roughly
    `index_rows` rows is searched in multiple shards.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    index_rows: int = 4_000_000


@stores_result
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings | None = None,
) -> DataFrame:
    """Return the best span per matching `doc_id` and `item_id`: `first_word` (0-based), `n_words`, `similarity`.

    Words are lowercased sequences of letters and digits. The similarity is the weighted Jaccard similarity
    of shingle counts, with ties broken by the earliest span. Null texts and texts shorter than one
    shingle never match. Rows with the same id, including null, are grouped together.
    """
    settings = settings or DecontaminationSettings()
    items = materialize(_prepare_benchmark_items(benchmark, settings.shingle_words))
    item_windows = materialize(_item_windows(items))
    n_shards = max(
        1, math.ceil(item_windows.count() * KEYS_PER_FINGERPRINT / settings.index_rows)
    )
    distinct_items = materialize(
        items.select("item", "wanted").dropDuplicates(["item"])
    )
    stretches = _extract_candidate_regions(
        _hash_shingles(docs, "doc_id", settings.shingle_words), distinct_items, settings
    )
    doc_windows = _document_windows(
        broadcast_or_shuffle_join(
            stretches, distinct_items.select("item", _item_window_class()), "item"
        )
    )

    def find_simhash_spans(shard: int) -> DataFrame:
        shard_windows = item_windows.where(
            pmod(xxhash64("item", "offset"), lit(n_shards)) == shard
        )
        hits = join_within_hamming_radius(
            doc_windows, shard_windows, settings.radius
        ).join(
            broadcast(shard_windows.withColumnRenamed("fingerprint", "neighbour")),
            ["family", "neighbour", "item"],
        )
        return _extract_spans(hits, col("position") - col("offset"), col("length"))

    candidates = union_by_name(
        [
            *map(find_simhash_spans, range(n_shards)),
            _sharing_spans(stretches, distinct_items, settings.threshold),
        ]
    )
    scored_spans = broadcast_or_shuffle_join(candidates, items, "item").select(
        "doc_id",
        "item_id",
        "first_word",
        (F.size("span") + (settings.shingle_words - 1)).alias("n_words"),
        _span_similarity().alias("similarity"),
    )
    best_span = max_by(
        struct("first_word", "n_words", "similarity"),
        expr("(similarity, -first_word, -n_words)"),
    )
    best_matches = (
        scored_spans.groupBy("doc_id", "item_id")
        .agg(best_span.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
    return best_matches.where(col("similarity") >= settings.threshold)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings | None = None,
) -> DataFrame:
    """Drop rows whose `doc_id` is null or appears in `benchmark_matches`, preserving the input schema."""
    docs = docs.where(col("doc_id").isNotNull())
    contaminated_ids = benchmark_matches(docs, benchmark, settings).select("doc_id")
    return broadcast_or_shuffle_join(docs, contaminated_ids, "doc_id", "left_anti").to(
        docs.schema
    )


def _hash_shingles(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return `key` and the text's shingle hashes, in order, as `shingles` (null if there are none)."""
    words = df.select(
        key,
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words"),
    )
    n_shingles = F.size("words") - (size - 1)
    hashes = transform(
        sequence(lit(1), n_shingles),
        lambda start: xxhash64(F.slice("words", start, size)),
    )
    return words.select(key, when(n_shingles > 0, hashes).alias("shingles"))


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `item_id` with its shingles (`wanted`), duplicate shingles (`repeated`) and content hash (`item`)."""
    shingled = _hash_shingles(benchmark, "item_id", shingle_words).withColumn(
        "ordered", sort_array("shingles")
    )
    repeated = F.filter("ordered", lambda shingle, i: shingle == get("ordered", i + 1))
    return (
        shingled.dropna(subset="shingles")
        .select(
            "item_id",
            xxhash64("shingles").alias("item"),
            col("shingles").alias("wanted"),
            array_distinct(repeated).alias("repeated"),
        )
        .distinct()
    )


def _item_window_class() -> Column:
    """Return the `family`, `window` and `stride` columns of the largest class that fits an item's `wanted` shingles."""
    struct_template = "named_struct('family', {}, 'window', {}, 'stride', {})"
    classes = array(
        *(
            expr(struct_template.format(family, *sizes))
            for family, sizes in enumerate(_WINDOW_CLASSES)
        )
    )
    eligible_classes = F.filter(
        classes, lambda c: c.window + c.stride - 1 <= F.size("wanted")
    )
    return inline(F.slice(eligible_classes, -1, 1))


def _item_windows(items: DataFrame) -> DataFrame:
    """Compute the `fingerprint` at every `offset` of each distinct `item`, with its `length` and class (`family`)."""
    windows = (
        items.dropDuplicates(["item"])
        .select(
            "item", "wanted", F.size("wanted").alias("length"), _item_window_class()
        )
        .withColumn("offset", explode(expr("sequence(0, length - window)")))
    )
    fingerprinted = with_fingerprint(windows, expr("slice(wanted, offset + 1, window)"))
    return fingerprinted.select("family", "fingerprint", "item", "offset", "length")


def _document_windows(stretches: DataFrame) -> DataFrame:
    """Compute the `fingerprint` of each sliding `window` in a candidate region, advancing `position` by `stride`."""
    positions = expr(
        "CASE WHEN size(shingles) >= window THEN sequence(0, size(shingles) - window, stride) END"
    )
    windows = stretches.withColumn("position", explode(positions))
    return with_fingerprint(windows, expr("slice(shingles, position + 1, window)"))


def _min_shared_shingles(threshold: float) -> Column:
    """Return the minimum shingle overlap for a match. The epsilon stops floating-point error from rounding it up."""
    return greatest(ceil(F.size("wanted") * threshold - 1e-6), lit(1)).cast("int")


def _select_anchor_shingles(items: DataFrame, threshold: float) -> DataFrame:
    """Select one more `shingle` per `item` than a match can be missing, preferring the rarest across all items."""
    max_missing = F.size("wanted") - _min_shared_shingles(threshold)
    item_shingles = items.select(
        "item",
        F.size("wanted").alias("length"),
        max_missing.alias("spare"),
        explode("wanted").alias("shingle"),
    )
    rarity_rank = row_number().over(
        Window.partitionBy("item").orderBy("count", "shingle")
    )
    ranked = item_shingles.join(
        item_shingles.groupBy("shingle").count(), "shingle"
    ).withColumn("rarity", rarity_rank)
    return (
        ranked.where(col("rarity") <= col("spare") + 1)
        .select("shingle", "item", "length")
        .distinct()
    )


def _extract_candidate_regions(
    docs: DataFrame, items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Extract slices of document `shingles`, starting at `origin`, that cover every span around an anchor of `item`.

    Documents are split into blocks of the item's length, and anchors in the same block share one region.
    """
    anchors = materialize(_select_anchor_shingles(items, settings.threshold))
    n_shards = max(1, math.ceil(anchors.count() / settings.index_rows))
    # An inner explode would add a filter that computes the shingles a second time.
    doc_shingles = docs.select(
        "*", posexplode_outer("shingles").alias("position", "shingle")
    )
    length = col("length")
    block_start = col("position") - col("position") % length
    origin = greatest(block_start - length, lit(0))
    end = block_start + 2 * length

    def extract_shard_regions(shard: int) -> DataFrame:
        shard_anchors = anchors.where(pmod("item", lit(n_shards)) == shard)
        regions = doc_shingles.join(broadcast(shard_anchors), "shingle").select(
            "doc_id",
            "item",
            origin.alias("origin"),
            (end >= F.size("shingles")).alias("ends_text"),
            F.slice("shingles", origin + 1, end - origin).alias("shingles"),
        )
        return materialize(regions.distinct())

    return union_by_name(map(extract_shard_regions, range(n_shards)))


def _sharing_spans(
    stretches: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate spans that include the best span per document and `item`, if it reaches the threshold.

    A span scores at least as well one word earlier unless it ends on a shared shingle. A span truncated by
    the end of the text scores better one word later unless it starts on one. Only these two cases are kept.
    """
    item_length = F.size("wanted")
    region_size = F.size("shingles")
    min_shared = _min_shared_shingles(threshold)
    shared_positions = expr(
        "filter(sequence(0, size(shingles) - 1), place -> array_contains(wanted, shingles[place]))"
    )
    span_ends = F.filter(
        "shared", lambda pos, i: pos - get("shared", i - min_shared + 1) < item_length
    )
    truncated_starts = F.filter(
        "shared",
        lambda pos, i: (pos + item_length > region_size)
        & (F.size("shared") - i >= min_shared),
    )
    span_starts = array_union(
        transform(span_ends, lambda pos: pos - item_length + 1), truncated_starts
    )
    candidates = (
        broadcast_or_shuffle_join(stretches, items, "item")
        .withColumn("shared", shared_positions)
        .withColumn("start", explode(span_starts))
    )
    return _extract_spans(candidates, col("start"), item_length)


def _extract_spans(stretches: DataFrame, start: Column, length: Column) -> DataFrame:
    """Extract the distinct spans at `start`. A span may be truncated by a text boundary, but not a region boundary."""
    clamped_start = greatest(start, lit(0))
    end = start + length
    is_valid = ((start >= 0) | (col("origin") == 0)) & (
        (end <= F.size("shingles")) | col("ends_text")
    )
    first_word = col("origin") + clamped_start
    span = F.slice("shingles", clamped_start + 1, end - clamped_start)
    return materialize(
        stretches.where(is_valid)
        .select("doc_id", "item", first_word.alias("first_word"), span.alias("span"))
        .distinct()
    )


def _span_similarity() -> Column:
    """Return the weighted Jaccard similarity between a `span` and the item's shingles."""

    def count_occurrences(array_col: str, shingle: Column) -> Column:
        return F.size(array_col) - F.size(array_remove(array_col, shingle))

    def add_repeats(acc: Column, shingle: Column) -> Column:
        return acc + greatest(
            least(
                count_occurrences("span", shingle), count_occurrences("wanted", shingle)
            )
            - 1,
            lit(0),
        )

    distinct_shared = F.size(array_intersect("span", "wanted"))
    return aggregate(
        "repeated",
        distinct_shared,
        add_repeats,
        lambda shared: shared / (F.size("span") + F.size("wanted") - shared),
    )
