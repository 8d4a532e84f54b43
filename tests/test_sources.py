"""Tests for readers, writers and the shared storage directory."""

import gzip
from types import SimpleNamespace

import pytest
from offerrank.sources.exports import (
    EXPORTED_TABLES,
    profile_columns,
    load_exports,
    load_visit_log,
    open_exports,
)
from offerrank.sources.files import HadoopFileSystem
from offerrank.sources.offer_files import offer_file_ingest
from offerrank.sources.schemas import SCHEMAS, VISIT_CORE_COLUMNS, SourceError
from offerrank.sources.storage import (
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_dir,
    create_small_dataframe,
    store,
)
from offerrank.sources.tables import enforce_schema, open_tables
from tests.made_up import NOON, to_arrow_table, export_as_csv, write_tables
from tests.support import assert_same_rows, collect_records, settings, collect_tuples

USER_AGE_SCHEMA = {"user_id": "string", "age": "smallint"}


def test_enforce_schema_validates_columns_and_widens_types(spark):
    df = create_small_dataframe(
        spark, [(3, "ann", 0)], "age tinyint, user_id string, extra int"
    )
    assert enforce_schema(df, USER_AGE_SCHEMA, "people").dtypes == list(
        USER_AGE_SCHEMA.items()
    )
    with pytest.raises(SourceError, match="people has no column age"):
        enforce_schema(df.drop("age"), USER_AGE_SCHEMA, "people")
    with pytest.raises(SourceError, match="age is int, expected smallint"):
        enforce_schema(df.toDF("extra", "user_id", "age"), USER_AGE_SCHEMA, "people")


def test_loaded_exports_match_source_with_empty_strings_as_null(
    spark, awkward, tmp_path
):
    loaded = load_exports(
        spark, export_as_csv(tmp_path / "csv", awkward), f"{tmp_path}/tables"
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_tuples(
            profile_columns({**loaded, "nothing": loaded["roster"].limit(0)})
        )
    }
    assert (
        profile.pop(("nothing", "user_id")),
        profile.pop(("nothing", "line_no")),
    ) == ((0, 0, 0, 0), (0, 0, 0, None))
    for table in EXPORTED_TABLES:
        rows = [
            {column: None if value == "" else value for column, value in row.items()}
            for row in awkward[table]
        ]
        assert_same_rows(
            open_tables(spark, f"{tmp_path}/tables")[table], to_arrow_table(table, rows)
        )
        for column, dtype in SCHEMAS[table].items():
            non_null_values = [
                row[column] for row in rows if row.get(column) is not None
            ]
            total_length = sum(map(len, non_null_values)) if dtype == "string" else None
            assert profile.pop((table, column)) == (
                len(rows),
                len(rows) - len(non_null_values),
                len(set(non_null_values)),
                total_length,
            )
    assert not profile


def test_open_exports_accepts_source_system_file_names_and_headers(spark, tmp_path):
    (tmp_path / "sample_submission.csv").write_text(
        "USER_ID_hash,PURCHASED_COUPONS\nzed,\nann,\n"
    )
    (tmp_path / "coupon_visit_train.csv").write_text(
        "PURCHASE_FLG,I_DATE,VIEW_COUPON_ID_hash,USER_ID_hash\n1,2012-02-01 12:00:00,o,ann\n"
    )
    for name in (
        "pref",
        "pref_office",
        "small_area_name",
        "big_area_name",
        "capsule_text",
        "genre",
    ):
        (tmp_path / f"{name}.csv").write_text(
            "jpn;en\n" + "食;Food, hot\n" * (name == "genre"), encoding="utf-8"
        )
    tables = open_exports(spark, str(tmp_path))
    assert collect_tuples(tables.roster) == [("zed", 1), ("ann", 2)]
    assert collect_tuples(tables.visits) == [("ann", "o", NOON, 1)]
    assert collect_tuples(tables.translations) == [("genre", "食", "Food, hot")]


def test_month_reload_overwrites_only_that_partition(
    spark, awkward, awkward_dir, tmp_path
):
    source_path = f"{export_as_csv(tmp_path / 'csv', awkward)}/visits.csv"
    table_dir = tmp_path / "log"
    load_visit_log(spark, source_path, str(table_dir))
    files_before = set(table_dir.glob("*/part-*"))
    visits_df = load_visit_log(spark, source_path, str(table_dir), month="2012-06")

    assert {
        path.parent.name for path in files_before ^ set(table_dir.glob("*/part-*"))
    } == {"visit_month=2012-06"}
    assert_same_rows(
        visits_df.drop("visit_month"),
        open_tables(spark, awkward_dir).visits.select(*VISIT_CORE_COLUMNS),
    )
    assert all(
        row["visit_month"] == f"{row['i_date']:%Y-%m}"
        for row in collect_records(visits_df)
    )


def test_reload_clears_stale_partitions_and_preserves_data_on_failure(spark, tmp_path):
    def load_visits(*dates, month=None):
        csv_body = "".join(f"ann,o,{date},0\n" for date in dates)
        (tmp_path / "log.csv").write_text(f"{','.join(VISIT_CORE_COLUMNS)}\n{csv_body}")
        visits_df = load_visit_log(
            spark, f"{tmp_path}/log.csv", f"{tmp_path}/log", month
        )
        return sorted(
            visit_month
            for (visit_month,) in collect_tuples(visits_df.select("visit_month"))
        )

    assert load_visits("2012-04-01", "2012-05-01", "2012-06-01") == [
        "2012-04",
        "2012-05",
        "2012-06",
    ]
    with pytest.raises(Exception, match="no timestamp_ntz"):
        load_visits("yesterday", month="2012-04")
    assert load_visits("2012-05-01", month="2012-06") == ["2012-04", "2012-05"]
    assert load_visits("2012-05-01") == ["2012-05"]
    with pytest.raises(SourceError, match="no month"):
        load_visits(month="../2012")


def test_export_is_parsed_lazily_and_only_once(spark, awkward, tmp_path):
    with settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/shared"}):
        tables = open_exports(spark, export_as_csv(tmp_path / "csv", awkward))
    tables.check("users", "purchases")
    assert not list(tmp_path.rglob("*.parquet"))
    assert tables.users.inputFiles() == [
        path.as_uri() for path in tmp_path.rglob("*.parquet")
    ]


def test_offer_ingest_assigns_first_matching_status_and_quarantines_invalid_lines(
    spark, tmp_path
):
    # Synthetic CSV lines, most of them intentionally malformed.
    expected_statuses = {
        '"a ""b"", c",2012-01-08,2012-01-09 23:59:59,-007': "ok",
        '"' + 'long ""' * 20_000 + '",2012-01-08,2012-01-09,"NA"': "ok",
        "a,2012-01-08,2012-01-09,1,": "bad_shape",
        '"a"b,2012-01-08,2012-01-09,1': "bad_shape",
        " ": "bad_shape",
        ",2012-01-08,2012-01-09, 1": "bad_value",
        "a,2012-01-08,2012-01-09,１": "bad_value",
        "a,2012-01-08,2012-01-09,9223372036854775808": "bad_value",
        "a,2012-1-8,2012-01-09,1": "bad_value",
        "a,2012-01-08 24:00:00,2012-01-09,1": "bad_value",
        "a,2012-01-08 23:59:60,2012-01-09,1": "bad_value",
        "a,2012-01-08T12:00:00,2012-01-09,1": "bad_value",
        "NA,2012-01-08,2012-01-09,1": "missing_required",
    }
    body = "\n".join(
        ["COUPON_ID_hash,DISPFROM,DISPEND,PRICE_RATE", "", *expected_statuses]
    )
    data_dir = write_tables(
        tmp_path, offer_files=[{"file_id": 1, "delivered_at": NOON, "body": body}]
    )
    records = collect_records(
        offer_file_ingest(spark, data_dir, data_dir).orderBy("line_no")
    )

    assert [(row["line_no"], row["status"]) for row in records] == list(
        enumerate(expected_statuses.values(), start=3)
    )
    assert (
        records[0]["offer_id"],
        records[0]["price_rate"],
        records[-1]["price_rate"],
    ) == ('a "b", c', -7, None)
    quarantine_df = spark.read.parquet(f"{data_dir}/quarantined_lines").select(
        "raw_line", "status"
    )
    assert dict(collect_tuples(quarantine_df)) == {
        line: status for line, status in expected_statuses.items() if status != "ok"
    }


def test_store_overwrites_existing_table(spark, tmp_path):
    for rows in ([("a", 1), ("b", 2)], [("b", 3)]):
        stored_df = store(
            create_small_dataframe(spark, rows, "part string, n int"),
            f"{tmp_path}/table",
            partition_by=["part"],
        )
        assert sorted(collect_tuples(stored_df)) == rows


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = [
            path
            for df in materialize_all(spark.range(1), spark.range(2))
            for path in df.inputFiles()
        ]
        assert all(map(HadoopFileSystem(spark).exists, scoped_files))
    assert not any(map(HadoopFileSystem(spark).exists, scoped_files))
    assert unscoped_df.count() == materialize(unscoped_df).count() == 3


def test_cluster_without_shared_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_accepts_local_path_only_if_executor_files_are_visible(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with settings(spark, {"spark.checkpoint.dir": f"file://{tmp_path}/mounted"}):
        assert get_shared_dir(spark) == f"file://{tmp_path}/mounted"
    monkeypatch.setattr(HadoopFileSystem, "data_files", lambda self, path: [])
    with settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/own"}), pytest.raises(
        RuntimeError, match="for itself"
    ):
        get_shared_dir(spark)
