"""Tests for batch tables and the incremental stores built on them."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import hour, lit, raise_error

from offerrank.incremental.catalog import OfferCatalog
from offerrank.incremental.counters import CounterTable
from offerrank.incremental.purchase_history import PurchaseHistory
from offerrank.sources.batch_tables import BUCKETS_SETTING, UpsertTable
from offerrank.sources.schemas import SCHEMAS, to_ddl
from offerrank.sources.storage import create_small_dataframe
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    to_arrow_table,
    make_purchase_line,
    offer,
    view,
)
from tests.support import (
    assert_same_rows,
    run_reference_query,
    settings,
    collect_tuples,
)

KEYED_SCHEMA = {"key": "string", "n": "int"}


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), to_ddl(SCHEMAS[table_name])
    )


def test_upserts_and_deletes_match_dict_semantics_across_compactions(spark, tmp_path):
    rng, keys, expected = random.Random(12), ["a", "b", "c", "d", None], {}
    table = UpsertTable(
        spark,
        str(tmp_path),
        KEYED_SCHEMA,
        ["key"],
        divided_by="pmod(hash(key), 2)",
        fan_in=2,
    )
    assert collect_tuples(table.read()) == []
    for batch_no in range(8):
        deleted_keys, upserts = rng.sample(keys, 2), {
            key: batch_no for key in rng.sample(keys, batch_no % 4)
        }
        upserts_df = create_small_dataframe(
            spark, upserts.items(), to_ddl(KEYED_SCHEMA)
        )
        deletes_df = create_small_dataframe(spark, zip(deleted_keys), "key string")
        assert table.upsert(f"2012-01/{batch_no}: é", upserts_df, deletes_df)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert Counter(collect_tuples(table.read())) == Counter(expected.items())
        assert all(len(runs) <= 3 for runs in table.changes.latest().runs.values())
    assert not table.upsert("2012-01/0: é", upserts_df)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.upsert(
        "first", create_small_dataframe(spark, [("a", 1)], to_ddl(KEYED_SCHEMA))
    )
    update_df = create_small_dataframe(spark, [("a", 2)], to_ddl(KEYED_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            "second", update_df.withColumn("n", raise_error(lit("stopped")).cast("int"))
        )
    uncommitted_df = create_small_dataframe(
        spark, [("junk", 9, False)], f"{to_ddl(KEYED_SCHEMA)}, deleted boolean"
    )
    uncommitted_df.write.parquet(f"{tmp_path}/batch=2/part=0", "append")
    assert collect_tuples(table.read()) == [("a", 1)]
    table.upsert("second", update_df)
    assert collect_tuples(table.read()) == [("a", 2)]


def test_single_key_batches_read_and_rewrite_only_one_bucket(spark, tmp_path):
    def open_table():
        return UpsertTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], fan_in=3)

    def count_rows(paths):
        return sum(
            pq.read_metadata(str(path).removeprefix("file://")).num_rows
            for path in paths
        )

    with settings(spark, {BUCKETS_SETTING: "25"}):
        open_table().upsert(
            "all", spark.range(50_000).selectExpr("string(id) AS key", "0 AS n")
        )
    initial_files = set(tmp_path.rglob("*.parquet"))
    for batch_no in (1, 2, 3):
        update_df = create_small_dataframe(
            spark, [("7", batch_no)], to_ddl(KEYED_SCHEMA)
        )
        matched_df = open_table().lookup(update_df)
        assert (
            collect_tuples(matched_df) == [("7", batch_no - 1)]
            and count_rows(matched_df.inputFiles()) < 2_200
        )
        open_table().upsert(str(batch_no), update_df)
    assert 1_800 < count_rows(set(tmp_path.rglob("*.parquet")) - initial_files) < 2_200
    assert collect_tuples(open_table().read().selectExpr("count(*)", "sum(n)")) == [
        (50_000, 3)
    ]


@pytest.mark.parametrize("groups", [[[1, 2, 3]], [[3], [1, 2], [3]], [[2], [1], [3]]])
def test_catalog_keeps_latest_record_regardless_of_merge_order(spark, tmp_path, groups):
    def make_offer_file(file_id, delivered_at, *records):
        lines = [
            "offer_id,price_rate,dispfrom,dispend",
            *(f"{record},{NOON},{NOON + 2 * DAY}" for record in records),
        ]
        return {
            "file_id": file_id,
            "delivered_at": delivered_at,
            "body": "\n".join(lines),
        }

    files = {
        1: make_offer_file(1, NOON + DAY, "changed,10", "new,1", "new,2"),
        2: make_offer_file(2, NOON + DAY, "changed,NA", "same,50", "kept,broken"),
        3: make_offer_file(
            3, NOON, "changed,30", "same,31", "new,32", "kept,also broken"
        ),
    }
    catalog = OfferCatalog(spark, str(tmp_path))
    catalog.start(
        make_dataframe(
            spark,
            "offers_train",
            [
                offer(offer_id, price_rate=50)
                for offer_id in ("kept", "same", "changed")
            ],
        )
    )
    for batch_no, file_ids in enumerate(groups):
        catalog.merge(
            str(batch_no),
            make_dataframe(
                spark, "offer_files", [files[file_id] for file_id in file_ids]
            ),
        )

    assert sorted(
        collect_tuples(
            catalog.read().select("offer_id", "price_rate", "file_id", "change")
        )
    ) == [
        ("changed", None, 2, "updated"),
        ("kept", 50, None, "kept"),
        ("new", 2, 1, "inserted"),
        ("same", 50, 2, "unchanged"),
    ]
    assert sorted(row[:3] for row in collect_tuples(catalog.quarantine.read())) == [
        (2, 4, "bad_value"),
        (3, 5, "bad_value"),
    ]


def test_incremental_counters_match_full_recompute(
    spark, awkward, awkward_dir, at_scale, tmp_path
):
    counters = CounterTable(spark, str(tmp_path))
    for batch_no in (0, 1, 2, 1):
        counters.merge(
            str(batch_no),
            make_dataframe(spark, "visits", awkward["visits"][batch_no::3]),
        )
    assert_same_rows(
        counters.read().drop("batch", "revised"),
        run_reference_query(awkward_dir, "visit_counters"),
    )


def test_late_arriving_visit_rewrites_only_subsequent_rows(spark, tmp_path):
    counters = CounterTable(spark, str(tmp_path))
    on_time_visits = [view("u", "o", NOON + hours * HOUR) for hours in (0, 1, 2)] + [
        view("u", "other")
    ]
    counters.merge("on time", make_dataframe(spark, "visits", on_time_visits))
    counters.merge(
        "late", make_dataframe(spark, "visits", [view("u", "o", NOON + HOUR)])
    )
    stored_df = (
        counters.read()
        .where("offer_id = 'o'")
        .select(hour("i_date"), "batch", "visit_cumcount", "revised")
    )
    assert sorted(collect_tuples(stored_df)) == [
        (12, 1, 0, False),
        (13, 1, 0, False),
        (13, 2, 1, False),
        (14, 1, 2, True),
    ]
    assert counters.table.changes.read().where("batch_no = 2").count() == 2


def test_purchase_history_keeps_duplicate_lines_and_skips_replayed_batches(
    spark, tmp_path
):
    history = PurchaseHistory(spark, str(tmp_path))
    next_day = NOON + DAY
    history.merge(
        "old",
        make_dataframe(
            spark,
            "purchases",
            [
                make_purchase_line("p", "both", "b", NOON),
                make_purchase_line("p", "old", "a", NOON),
            ],
        ),
    )
    new_lines = [
        make_purchase_line("q", "both", "b", next_day),
        make_purchase_line("q", "both", "a", next_day),
        *[make_purchase_line("r", "new", "c", next_day)] * 2,
    ]
    for _ in range(2):
        history.merge("new", make_dataframe(spark, "purchases", new_lines))
    assert sorted(collect_tuples(history.read())) == [
        ("both", ["a", "b", "b"], 3, 2, next_day, "updated"),
        ("new", ["c", "c"], 2, 1, next_day, "inserted"),
        ("old", ["a"], 1, 1, NOON, "kept"),
    ]
