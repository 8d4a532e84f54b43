"""Tests for jobs with exact results, on a synthetic dataset small enough to verify by hand.

Prefectures A, B and C lie on the equator at longitudes 0, 1 and 3.
"""

import math
from datetime import datetime

import pytest
from offerrank.plans.user_file import read_user_file, visit_tables_from_user_file
from offerrank.plans.users import located_users
from offerrank.plans.visit import build_user_features
from offerrank.reports.assumptions import coordinate_rounding_effect
from offerrank.sources.schemas import SCHEMAS, SourceError
from offerrank.sources.tables import open_tables
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    make_purchase_line,
    make_listing,
    offer,
    make_user,
    view,
    write_tables,
)
from tests.support import assert_same_rows, collect_tuples

JUNE = datetime(2012, 6, 18, 12)
TEST_WEEK = datetime(2012, 6, 24, 12)
FOOD = {"genre_name": "food", "pref_name": "A", "large_area_name": "east"}
SPA = {"genre_name": "spa", "pref_name": "C", "large_area_name": "west"}
HEADER = "USER_ID_hash,PURCHASED_COUPONS"


def make_rows(table_name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(SCHEMAS[table_name], row)) for row in rows]


SOURCE_TABLES = {
    "locations": make_rows(
        "locations", ("A", "A town", 0, 0), ("B", "B town", 0, 1), ("C", "C town", 0, 3)
    ),
    "translations": make_rows(
        "translations",
        ("pref", "A", "Aye"),
        ("genre", "food", "Food"),
        ("small_area_name", "a1", "A one"),
        ("pref_office", "A town", "Ayeton"),
    ),
    "users": [
        make_user("ann", sex_id="f", age=25, pref_name="A"),
        make_user(
            "bob", sex_id="m", age=40, pref_name="C", withdraw_date=datetime(2012, 3, 1)
        ),
        make_user("cy"),
        make_user("dee", sex_id="f", age=29, pref_name="A"),
    ],
    "roster": make_rows("roster", ("ann", 1), ("bob", 2), ("zed", 3)),
    "offers_train": [
        offer("o1", NOON, **FOOD, discount_price=100, price_rate=50),
        offer("o2", NOON, **SPA, discount_price=300, price_rate=70),
        offer("o3", JUNE, **FOOD, discount_price=200, price_rate=50),
        offer("o4", JUNE, **SPA, price_rate=90),
    ],
    "offers_test": [
        offer(
            "t1", TEST_WEEK, TEST_WEEK + DAY, **FOOD, discount_price=160, price_rate=50
        ),
        offer(
            "t2",
            TEST_WEEK + DAY,
            TEST_WEEK + 2 * DAY,
            **SPA,
            discount_price=300,
            price_rate=60,
        )
        | {"pref_name": "A"},
    ],
    "offer_areas_train": [
        make_listing(*row.split())
        for row in ("o1 A a1", "o1 B b1", "o2 C c1", "o3 A a1")
    ],
    "offer_areas_test": [
        make_listing(*row.split()) for row in ("t1 B b1", "t2 A a1", "t2 C c1")
    ],
    "purchases": [
        *[
            make_purchase_line(
                "p1", "ann", "o1", NOON + 2 * HOUR, item_count=2, small_area_name="a1"
            )
        ]
        * 2,
        make_purchase_line(
            "p2", "bob", "o2", NOON + 3 * HOUR, item_count=1, small_area_name="a1"
        ),
        make_purchase_line("p3", "ann", "o3", JUNE + HOUR, small_area_name="a1"),
        make_purchase_line("p4", "bob", "o3", JUNE + 2 * HOUR, item_count=1),
    ],
    "visits": [
        view("ann", "o1", NOON, referrer="first"),
        *(
            view("ann", "o1", NOON + hours * HOUR, flag)
            for hours, flag in {2: 1, 3: 0, 4: 1, 5: 0}.items()
        ),
        view("bob", "o1", NOON + HOUR),
        view("bob", "o3", JUNE + 2 * HOUR, 1),
        view(None, "o1", NOON + 30 * HOUR),
        view("cy", "t1", TEST_WEEK - DAY),
    ],
    "test_week_purchases": [
        make_purchase_line("q", *pair.split(), TEST_WEEK)
        for pair in ("ann t1", "ann t2", "bob t2", "bob o1")
    ],
    # The second delivery is deliberately malformed.
    "list_files": make_rows(
        "list_files",
        (1, "good", f"{HEADER}\nann,t1 t2\nbob,t2\nzed,\n"),
        (3, "poor", f'\ufeff{HEADER}\n"ann","T1 t2  t2 t1"'),
        (2, "poor", "user,list\r\nann,t1\r\n\r\nbroken\r\ncy,t1"),
    ),
}


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("site"), **SOURCE_TABLES)


def sort_for_comparison(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first and wrap floats in `pytest.approx`."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    return [
        tuple(
            pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


def test_coordinate_rounding_can_move_listing_out_of_range(spark, tmp_path):
    # Half precision rounds 1.8248 to 1869 / 1024.
    locations = make_rows("locations", ("A", None, 0, 0), ("B", None, 0, 1.8248))
    effects_df = coordinate_rounding_effect(
        spark, write_tables(tmp_path, **SOURCE_TABLES | {"locations": locations})
    )
    assert sort_for_comparison(collect_tuples(effects_df)) == [
        ("A", "B", 1.8248**2, (1869 / 1024) ** 2, "lost", 3)
    ]


def test_user_file_coordinates_are_used_as_provided(spark, site_dir, tmp_path):
    header = "LONGITUDE,LATITUDE,NOTE,USER_ID_hash,SEX_ID,AGE,PREF_NAME"
    path = tmp_path / "users.csv"
    path.write_text(f"{header}\n2.5,0,moved,ann,f,26,B\n,,,bob,m,40,C\n3,0,,eve,,,\n")
    assert sort_for_comparison(
        collect_tuples(visit_tables_from_user_file(spark, site_dir, str(path)))
    ) == [
        (0, "ann", 7, 4, 0, 5, 1, (5 * 1.5**2 + 2 * 2.5**2) / 7, 1, 26),
        (0, "bob", 1, 1, 0, 0, 1, None, 0, 40),
        (1, "ann", 2, 0, 2, 1, 2, (1.5**2 + 0.5**2) / 2, 1, 26),
        (1, "eve", 1, 0, 1, 0, 1, 0, 0, None),
    ]
    path.write_text(header.replace("AGE", "YEARS"))
    with pytest.raises(SourceError, match="no column age"):
        visit_tables_from_user_file(spark, site_dir, str(path))


def test_exported_users_can_be_read_as_user_file(spark, site_dir, tmp_path):
    located_users(spark, site_dir, str(tmp_path))
    assert_same_rows(
        read_user_file(spark, f"{tmp_path}/located_users"),
        build_user_features(open_tables(spark, site_dir)),
    )
