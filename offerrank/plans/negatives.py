"""Negative sampling: offers that were available to a user at purchase time but that they never purchased.

A purchase's candidate pool is the offers on display at that time that overlap the user's membership,
excluding any the user ever purchased. Purchases and offers both grow with the site, so materializing
the pools would take quadratic time. They are counted and sampled through an interval index instead.

Purchases close in time have nearly identical pools, so consecutive purchases are bucketed into *tiles*.
Each tile receives its offers once, which avoids shuffling the much larger set of sampled candidates.
Each purchase's candidates are kept in a single array, which avoids sorting them across purchases.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerrank.concurrency import run_concurrently
from offerrank.functions.times import epoch_micros
from offerrank.functions.values import or_zero
from offerrank.operators.intervals import build_containment_index, interval_join
from offerrank.operators.joins import broadcast_if_small, union_by_name
from offerrank.operators.numbering import number_rows
from offerrank.operators.skew import spread
from offerrank.plans.positives import (
    Shopping,
    get_purchased_pairs,
    deduplicate_purchases,
    join_display_intervals,
)
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import COMPACT_CODEC, materialize
from offerrank.sources.tables import Tables, open_tables

NEGATIVES_PER_PURCHASE = 9

_PURCHASE_COLUMNS = ("purchase_id", "user_id", "i_date")
_EXTRA_DRAWS = 7
_RETRY_GROWTH_FACTOR = 4
# A tile holds up to 16,384 purchases.
_TILE_BITS = 14
_PICKS_PER_PORTION = 200_000
# Sentinel later than any real timestamp, in epoch microseconds.
_MAX_TIME_MICROS = 1 << 60


def _select_display_intervals(offers: DataFrame, *columns: str) -> DataFrame:
    return offers.select(
        *columns,
        epoch_micros("dispfrom").alias("start"),
        epoch_micros("dispend").alias("end"),
    )


def _get_display_cut_points(tables: Tables) -> DataFrame:
    """Return cut points for `build_containment_index`. Displays start at a few fixed times of day, so cardinality is low."""
    return tables.offers_train.select(epoch_micros("dispfrom") - 1)


def _add_eligibility_interval(
    purchases: DataFrame, users: DataFrame, how: str
) -> DataFrame:
    """Add the interval that a display must contain to be active at purchase time and overlap the membership.

    This is the purchase timestamp, extended back to an earlier withdrawal or forward to a later registration.
    """
    return purchases.join(users, "user_id", how).select(
        *purchases.columns,
        col("reg_date").isNotNull().alias("is_member"),
        least(epoch_micros("i_date"), epoch_micros("withdraw_date")).alias("start"),
        greatest(epoch_micros("i_date"), epoch_micros("reg_date")).alias("end"),
    )


def sample_negatives(
    tables: Tables,
    purchase_history: Shopping,
    n: int = NEGATIVES_PER_PURCHASE,
    seed: int = 0,
    offer_key: str = "offer_id",
) -> DataFrame:
    """Sample `n` offers uniformly without replacement from each purchase's pool, or the whole pool if smaller.

    A purchase's eligible offers are indexed implicitly. Seeded hashes select indices, which are resolved to
    offers within its tile. Duplicates and purchased offers are rejected. The few purchases with too few
    samples are retried with more draws, and finally with full enumeration, so no pool is truncated.

    The output `offer_id` holds the offers' `offer_key` column; the choice of key does not affect the sample.
    """
    purchases = _assign_time_ordered_ids(purchase_history.occasions)
    n_tiles = purchases.count() >> _TILE_BITS
    intervals = _add_eligibility_interval(purchases, tables.users, "inner").select(
        "occasion", "start", "end"
    )
    displays = _select_display_intervals(
        tables.offers_train, *dict.fromkeys(["offer_id", offer_key])
    )
    index = build_containment_index(
        displays, intervals, [], _get_display_cut_points(tables)
    )
    n_draws = n + _EXTRA_DRAWS
    # A `slot` encodes a block and a position within it as one integer: block offset plus position.
    block_offset = col("block").cast("bigint") * tables.offers_train.count()

    def build_slot_lookup() -> DataFrame:
        numbered = number_rows(
            index.spans.drop("start"), [desc("end"), "offer_id"], "place", ["block"]
        )
        offer = struct(*displays.drop("start", "end").columns)
        return numbered.select(
            (block_offset + col("place")).alias("slot"), offer.alias("offer")
        )

    slot_lookup, pending, purchased_pairs = run_concurrently(
        tables.spark,
        build_slot_lookup,
        lambda: _sample_slots(
            _collect_purchase_blocks(
                index.probes.withColumn("base", block_offset), purchases, n_tiles
            ),
            n_draws,
            seed,
        ),
        lambda: _get_purchased_pairs_by_tile(
            purchases,
            join_display_intervals(purchase_history.bought, tables.offers_train),
        ),
    )

    results = []
    while True:
        candidates = _resolve_unpurchased_offers(
            pending, slot_lookup, purchased_pairs, n_tiles
        )
        results.append(
            materialize(
                _finalize_samples(candidates, n, seed, offer_key), COMPACT_CODEC
            )
        )
        incomplete = results[-1].where("is_short").select("occasion")
        if not (n_incomplete := incomplete.count()):
            break
        n_draws *= _RETRY_GROWTH_FACTOR
        pending = _sample_slots(
            pending.join(
                broadcast_if_small(incomplete, n_incomplete), "occasion", "left_semi"
            ),
            n_draws,
            seed,
        )

    samples = union_by_name(results).select(
        *_PURCHASE_COLUMNS, posexplode("draw").alias("earlier", "offer_id")
    )
    return samples.selectExpr(
        "purchase_id",
        "earlier + 1 AS draw",
        "user_id",
        "i_date",
        "offer_id",
        "0 AS target",
    )


def _assign_time_ordered_ids(purchases: DataFrame) -> DataFrame:
    """Materialize the purchases with a compact surrogate key, `occasion`, that increases with purchase time."""
    ordered = purchases.repartitionByRange(
        "i_date", "purchase_id"
    ).sortWithinPartitions("i_date")
    return materialize(
        ordered.withColumn("occasion", monotonically_increasing_id()), COMPACT_CODEC
    )


def _tile_column() -> Column:
    return shiftright("occasion", _TILE_BITS).alias("tile")


def _collect_purchase_blocks(
    blocks: DataFrame, purchases: DataFrame, n_tiles: int
) -> DataFrame:
    """Return one row per purchase, with the index `blocks` holding its eligible offers and the offer count, `open_offers`."""
    eligible_blocks = blocks.where(col("covering") > 0).select(
        "occasion", struct("base", "covering").alias("block")
    )
    combined = spread(
        union_by_name([purchases, eligible_blocks]).withColumn("tile", _tile_column()),
        "tile",
        at_least=n_tiles,
    )
    with_blocks = combined.withColumn(
        "blocks", collect_list("block").over(Window.partitionBy("occasion", "tile"))
    )
    # After the union, a null `block` identifies the purchase row.
    return with_blocks.where(col("block").isNull() & (size("blocks") > 0)).select(
        "occasion",
        "tile",
        *_PURCHASE_COLUMNS,
        sort_array("blocks").alias("blocks"),
        aggregate(
            "blocks.covering", lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("open_offers"),
    )


def _get_purchased_pairs_by_tile(
    purchases: DataFrame, purchased_pairs: DataFrame
) -> DataFrame:
    """For each tile, return the purchased pairs on display on a day when their user made a purchase in that tile."""

    def truncate_to_day(column: str) -> Column:
        return col(column).cast("date").cast("timestamp_ntz")

    purchase_days = purchases.select(
        _tile_column(), "user_id", truncate_to_day("i_date").alias("day")
    ).distinct()
    intervals = purchased_pairs.withColumn("dispfrom", truncate_to_day("dispfrom"))
    matched = interval_join(
        materialize(purchase_days, COMPACT_CODEC),
        "day",
        intervals,
        "dispfrom",
        "dispend",
        ["user_id"],
    )
    return materialize(matched.select("tile", *PAIR_KEYS), COMPACT_CODEC)


def _should_enumerate_offers(n_draws: int) -> Column:
    """Check whether there are so few eligible offers that random draws would mostly be duplicates."""
    return col("open_offers") <= 3 * n_draws


def _sample_slots(purchases: DataFrame, n_draws: int, seed: int) -> DataFrame:
    """Sample distinct indices into each purchase's eligible offers, map them to `slots` and materialize the result."""

    def draw_index(attempt: Column) -> Column:
        return pmod(xxhash64(lit(seed), "purchase_id", attempt), col("open_offers")) + 1

    def scan_block(acc: Column, block: Column) -> Column:
        """Advance the slot search by one block. `acc` is the negated remaining offset until it resolves to a slot."""
        next_acc = acc + block["covering"]
        return (
            when(acc > 0, acc)
            .when(next_acc < 0, next_acc)
            .otherwise(block["base"] - acc)
        )

    indices = when(
        _should_enumerate_offers(n_draws), sequence(lit(1), "open_offers")
    ).otherwise(array_distinct(transform(sequence(lit(1), lit(n_draws)), draw_index)))
    slots = transform(indices, lambda index: aggregate("blocks", -index, scan_block))
    return materialize(
        purchases.withColumns(
            {"slots": slots, "tried_all": _should_enumerate_offers(n_draws)}
        ),
        COMPACT_CODEC,
    )


def _resolve_unpurchased_offers(
    purchases: DataFrame,
    slot_lookup: DataFrame,
    purchased_pairs: DataFrame,
    n_tiles: int,
) -> DataFrame:
    """Resolve each purchase's slots to candidate offers (`picks`), excluding those the user purchased.

    Purchases, offers and purchased pairs are co-partitioned by tile, since a join would shuffle the candidates.
    """
    offers = (
        purchases.select("tile", explode("slots").alias("slot"))
        .distinct()
        .join(slot_lookup, "slot")
    )
    passthrough_columns = ["occasion", *_PURCHASE_COLUMNS, "tried_all"]
    combined = union_by_name(
        [
            purchases.select(*passthrough_columns, "tile", "slots"),
            offers,
            purchased_pairs,
        ]
    )
    # Offers and purchased pairs have a null `occasion`, so they sort first within their tile.
    ordered = spread(combined, "tile", at_least=n_tiles).sortWithinPartitions(
        "tile", "occasion"
    )
    schema = combined.select(*passthrough_columns, array("offer").alias("picks")).schema
    return ordered.mapInArrow(
        _make_slot_reader(passthrough_columns), schema.toNullable()
    )


def _make_slot_reader(
    passthrough_columns: list[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that yields each purchase's `passthrough_columns` and `picks`.

    The input must be sorted by tile, lookup rows first. Only one tile's offers are held in memory at a time.
    """

    def find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
        return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)

    def add_candidates(
        purchases: pa.RecordBatch, lookup: pa.RecordBatch
    ) -> pa.RecordBatch:
        offers = lookup.filter(lookup["slot"].is_valid())
        purchased_pairs = lookup.filter(lookup["slot"].is_null())
        offer_ids = offers["offer"].field("offer_id")
        buyer_ids = purchased_pairs["user_id"]
        stride = len(offers) + 1
        purchase_indices = np.repeat(
            np.arange(len(purchases)), purchases["slots"].value_lengths()
        )
        offer_indices = find_indices(purchases["slots"].flatten(), offers["slot"])
        candidate_keys = (
            find_indices(purchases["user_id"], buyer_ids)[purchase_indices] * stride
            + find_indices(offer_ids, offer_ids)[offer_indices]
        )
        purchased_keys = find_indices(buyer_ids, buyer_ids) * stride + find_indices(
            purchased_pairs["offer_id"], offer_ids
        )
        is_unpurchased = (
            find_indices(pa.array(candidate_keys), pa.array(purchased_keys)) < 0
        )
        offsets = purchase_indices[is_unpurchased].searchsorted(
            np.arange(len(purchases) + 1)
        )
        candidates = pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            offers["offer"].take(offer_indices[is_unpurchased]),
        )
        return purchases.select(passthrough_columns).append_column("picks", candidates)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = (
            batch.filter(pc.equal(batch["tile"], tile))
            for batch in batches
            for tile in batch["tile"].unique()
        )
        for _, tile_batches in groupby(
            split_batches, lambda tile_batch: tile_batch["tile"][0].as_py()
        ):
            lookup_batches = []
            for tile_batch in tile_batches:
                if n_lookup_rows := tile_batch["occasion"].null_count:
                    lookup_batches.append(
                        tile_batch.slice(0, n_lookup_rows).select(
                            ["slot", "offer", *PAIR_KEYS]
                        )
                    )
                chunk_size = max(
                    1,
                    _PICKS_PER_PORTION
                    // (pc.max(tile_batch["slots"].value_lengths()).as_py() or 1),
                )
                for start in range(n_lookup_rows, len(tile_batch), chunk_size):
                    yield add_candidates(
                        tile_batch.slice(start, chunk_size),
                        pa.concat_batches(lookup_batches),
                    )

    return process_batches


def _finalize_samples(
    candidates: DataFrame, n: int, seed: int, offer_key: str
) -> DataFrame:
    """Set `draw` to each purchase's first `n` candidates in random order, or null if it needs a retry (`is_short`)."""

    def add_sort_key(offer: Column) -> Column:
        sort_key = xxhash64(lit(seed), "purchase_id", offer["offer_id"])
        return struct(
            sort_key.alias("ticket"),
            offer["offer_id"].alias("offer_id"),
            offer[offer_key].alias("key"),
        )

    needs_retry = (size("picks") < n) & ~col("tried_all")
    sampled_keys = F.slice(sort_array(transform("picks", add_sort_key)), 1, n)["key"]
    return candidates.select(
        "occasion",
        *_PURCHASE_COLUMNS,
        needs_retry.alias("is_short"),
        when(~needs_retry, sampled_keys).alias("draw"),
    )


def negative_examples(
    spark: SparkSession, data_dir: str, n: int = NEGATIVES_PER_PURCHASE, seed: int = 0
) -> DataFrame:
    """For each purchase, sample up to `n` training offers on display that its user was eligible for but never purchased."""
    tables = open_tables(spark, data_dir).require("purchases", "offers_train", "users")
    return sample_negatives(tables, Shopping.of(tables.purchases), n, seed)


def negative_pool_sizes(
    spark: SparkSession, data_dir: str, n: int = NEGATIVES_PER_PURCHASE
) -> DataFrame:
    """For each purchase, count the offers on display, those its user was eligible for and those left to sample.

    `is_short` flags purchases whose pool has fewer than `n` offers.
    """
    tables = open_tables(spark, data_dir).require("purchases", "offers_train", "users")
    # A null `owner` represents the full catalogue; a user ID represents that user's purchased offers.
    purchased_intervals = _select_display_intervals(
        join_display_intervals(
            get_purchased_pairs(tables.purchases), tables.offers_train
        ),
        "user_id",
    )
    display_intervals = union_by_name(
        [
            purchased_intervals.withColumnRenamed("user_id", "owner"),
            _select_display_intervals(tables.offers_train),
        ]
    )

    point_interval = struct(
        epoch_micros("i_date").alias("start"), epoch_micros("i_date").alias("end")
    )
    probe_intervals = array_distinct(array(point_interval, struct("start", "end")))
    is_extended = col("start") < col("end")
    probes = (
        _add_eligibility_interval(
            deduplicate_purchases(tables.purchases), tables.users, "left"
        )
        .select(*_PURCHASE_COLUMNS, "is_member", inline(probe_intervals))
        .withColumn("owner", explode(array("user_id", lit(None))))
    )

    def count_offers(condition):
        point_count = F.sum(when(condition & ~is_extended, col("covering")))
        extended_count = F.sum(when(condition & is_extended, col("covering")))
        return point_count, when(
            col("is_member"), coalesce(extended_count, point_count)
        ).otherwise(0)

    n_displayed, n_eligible = count_offers(col("owner").isNull())
    n_purchased, n_eligible_purchased = count_offers(col("owner").isNotNull())
    return (
        build_containment_index(
            display_intervals, probes, ["owner"], _get_display_cut_points(tables)
        )
        .probes.groupBy(*_PURCHASE_COLUMNS, "is_member")
        .agg(
            n_displayed.alias("on_display"),
            n_purchased.alias("ever_bought"),
            n_eligible.alias("while_member"),
            (n_eligible - n_eligible_purchased).alias("pool_size"),
        )
        .withColumn("is_short", col("pool_size") < n)
        .drop("is_member")
    )


def offer_member_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, count the users whose membership overlaps its display interval, overall and in the shop's prefecture."""
    tables = open_tables(spark, data_dir).require(
        "offers_train", "offers_test", "users"
    )
    # A null `region` represents the nationwide total.
    region = explode(array_distinct(array("pref_name", lit(None)))).alias("region")
    memberships = tables.users.select(
        epoch_micros("reg_date").alias("start"),
        coalesce(epoch_micros("withdraw_date"), lit(_MAX_TIME_MICROS)).alias("end"),
        region,
    )
    # Swap the display bounds to express overlap as containment: membership start <= dispend and end >= dispfrom.
    displays = tables.stacked("offers").select(
        "test",
        "offer_id",
        epoch_micros("dispend").alias("start"),
        epoch_micros("dispfrom").alias("end"),
        region,
    )
    is_local = col("region").isNotNull()
    return (
        build_containment_index(
            memberships,
            displays,
            ["region"],
            tables.stacked("offers").select(epoch_micros("dispend")),
        )
        .probes.groupBy("test", "offer_id")
        .agg(
            F.sum(when(~is_local, col("covering"))).alias("members"),
            or_zero(F.sum(when(is_local, col("covering")))).alias("local_members"),
        )
    )
