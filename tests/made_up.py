"""Small source tables for the tests. All users, offers, locations and addresses are synthetic."""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offerrank.sources.exports import EXPORT_NAMES
from offerrank.sources.schemas import DICTIONARY_BY_COLUMN, SCHEMAS, USABLE_DAY_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2012, 2, 1, 12)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)
TICK = timedelta(microseconds=1)

LOCATIONS = [
    {
        "pref_name": name,
        "prefectual_office": f"{name}市",
        "latitude": lat,
        "longitude": lon,
    }
    for name, lat, lon in [
        ("北県", 35.689521, 139.691704),
        ("南県", 35.447753, 139.642514),
        ("西県", 36.390668, 138.160406),
        ("島県", 26.212401, 127.680932),
        ("双県", 35.689521, 139.691704),
    ]
]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table_name].items()}
        ),
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def export_as_csv(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the site's export format: one CSV per table and one semicolon-delimited file per dictionary."""

    def write_csv(
        name: str, columns: list[str], rows: list[dict], delimiter: str
    ) -> None:
        with (output_dir / f"{name}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(
                file, columns, extrasaction="ignore", delimiter=delimiter
            )
            writer.writeheader()
            writer.writerows(rows)

    output_dir.mkdir(parents=True)
    for table_name in tables.keys() & EXPORT_NAMES.keys():
        write_csv(table_name, sorted(SCHEMAS[table_name]), tables[table_name], ",")
    for name in DICTIONARY_BY_COLUMN.values():
        write_csv(
            name,
            ["jpn", "en"],
            [
                row
                for row in tables.get("translations", [])
                if row["dictionary"] == name
            ],
            ";",
        )
    return str(output_dir)


def make_user(user_id: str, **columns) -> dict:
    return {"user_id": user_id, "reg_date": datetime(2010, 1, 1), **columns}


def offer(
    offer_id: str, dispfrom: datetime = NOON, dispend: datetime | None = None, **columns
) -> dict:
    return {
        "offer_id": offer_id,
        "dispfrom": dispfrom,
        "dispend": dispend or dispfrom + 2 * DAY,
        **columns,
    }


def make_purchase_line(
    purchase_id: str,
    user_id: str,
    offer_id: str,
    i_date: datetime = NOON + HOUR,
    **columns,
) -> dict:
    return {
        "purchase_id": purchase_id,
        "user_id": user_id,
        "offer_id": offer_id,
        "i_date": i_date,
        **columns,
    }


def view(
    user_id: str | None,
    offer_id: str,
    i_date: datetime = NOON,
    purchase_flg: int = 0,
    **columns,
) -> dict:
    base_row = {
        "user_id": user_id,
        "offer_id": offer_id,
        "i_date": i_date,
        "purchase_flg": purchase_flg,
    }
    return {**base_row, "received_at": i_date, **columns}


def make_listing(
    offer_id: str, pref_name: str | None, small_area_name: str | None = None
) -> dict:
    return {
        "offer_id": offer_id,
        "pref_name": pref_name,
        "small_area_name": small_area_name,
    }


def roster(user_ids: list[str]) -> list[dict]:
    """Build roster rows with descending, non-consecutive line numbers."""
    return [
        {"user_id": user_id, "line_no": 500 - 3 * index}
        for index, user_id in enumerate(user_ids)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, unknown IDs, inverted intervals and hot keys.

    Timestamps are sampled at or near a few boundary values, so boundary conditions are exercised often.
    """
    rng = random.Random(seed)
    pick = rng.choice
    boundaries = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2011, 11, 6, 1, 30),
        datetime(2012, 1, 8),
        datetime(2012, 1, 15),
        datetime(2012, 3, 10, 2, 30),
        datetime(2012, 3, 11, 2, 30),
        datetime(2012, 6, 17),
        datetime(2012, 6, 20, 12),
    ]
    offsets = [
        0 * DAY,
        0 * DAY,
        TICK,
        -TICK,
        SECOND,
        HOUR / 2,
        HOUR / 2 - TICK,
        9 * HOUR,
        DAY,
        -DAY,
        7 * DAY,
    ]
    prefectures = [location["pref_name"] for location in LOCATIONS] + [
        "北県",
        "北県 ",
        "",
        None,
        None,
    ]
    areas = ["a", "A", "a b", "a.b", "`", "北県", None]

    def random_time() -> datetime:
        return pick(boundaries) + pick(offsets)

    def random_offer(offer_id: str, start: datetime, end: datetime) -> dict:
        return offer(
            offer_id,
            start,
            end,
            capsule_text=pick(["茶", "湯", "\U00020bb7", "ｱ", None]),
            genre_name=pick(
                ["食", "美", "e\u0301", "é", None] + ["新"] * offer_id.startswith("t")
            ),
            price_rate=pick([0, 50, 50, 90, None]),
            catalog_price=pick([400, 9_999_999, 2**40, None]),
            discount_price=pick([0, 100, 100, 250, 700, -5, None]),
            dispperiod=pick([1, 3, None]),
            validfrom=pick([random_time(), None]),
            validend=pick([random_time(), None]),
            validperiod=pick([30, None, None]),
            large_area_name=pick(["東", "西", None]),
            pref_name=pick(prefectures),
            small_area_name=pick(areas),
            **{day: pick([0, 1, 2, None]) for day in USABLE_DAY_COLUMNS},
        )

    test_week = [
        datetime(2012, 6, 24, 12) + day * DAY + offset
        for day in range(7)
        for offset in offsets[:4]
    ]
    users = [
        make_user(
            f"u{i:02}",
            reg_date=pick(
                [
                    datetime(1960, 1, 1),
                    datetime(1960, 1, 1),
                    random_time(),
                    pick(test_week),
                ]
            ),
            withdraw_date=pick([None, None, random_time(), pick(test_week)]),
            sex_id=pick(["f", "m", "F", None]),
            age=pick([0, 25, 29, 112, None]),
            pref_name=pick(prefectures),
        )
        for i in range(30)
    ]
    train_offers = [
        random_offer(
            f"o{i:02}", *sorted([random_time(), random_time()], reverse=i % 9 == 8)
        )
        for i in range(44)
    ]
    train_offers.append(
        random_offer("forever", datetime(1950, 1, 1), datetime(9999, 12, 31))
    )
    test_offers = [
        random_offer(f"t{i:02}", pick(test_week[:12]), pick(test_week[4:]))
        for i in range(16)
    ]

    buyer_ids = (
        [row["user_id"] for row in users[:20]] + ["u00"] * 10 + ["stranger", "o01"]
    )
    offer_ids = (
        [row["offer_id"] for row in train_offers] + ["forever"] * 20 + ["ghost", "t00"]
    )
    purchases = [
        make_purchase_line(
            f"p{rng.randrange(170)}",
            pick(buyer_ids),
            pick(offer_ids),
            random_time(),
            item_count=pick([1, 3, None]),
        )
        | {"small_area_name": pick(areas)}
        for _ in range(220)
    ]
    viewed_ids = offer_ids + [row["offer_id"] for row in test_offers] + ["phantom"]
    referrers = [
        None,
        None,
        "https://a.example/?q=1,2",
        'https://b.example/"x"',
        "https://c.example/" + "x" * 3000,
    ]
    visits = [
        view(
            pick([*buyer_ids, None]),
            pick(viewed_ids),
            random_time(),
            pick([0, 0, 1]),
            received_at=random_time(),
        )
        | {
            "purchase_id": pick([None, "p1", "p2"]),
            "page_serial": pick([1, 2, None]),
            "referrer": pick(referrers),
        }
        for _ in range(700)
    ]
    visits += [
        view("u00", "forever", boundaries[2], flag) for flag in [0] * 30 + [1] * 30
    ]
    visits += [row | {"received_at": random_time()} for row in visits[:40]]

    def random_listings(ids: list[str]) -> list[dict]:
        rows = [
            make_listing(offer_id, pick(prefectures), pick(areas))
            for offer_id in ids
            for _ in range(pick([0, 1, 2, 5]))
        ]
        return rows + rows[:3] * 14

    def random_list_file(file_id: int) -> dict:
        """Generate a deliberately malformed file of recommendation lists."""
        header = pick(
            [
                "USER_ID_hash,PURCHASED_COUPONS",
                '\ufeff"USER_ID_hash","PURCHASED_COUPONS"',
                "user,offers",
            ]
        )
        templates = ["{},{}"] * 6 + [
            '"{}","{} "',
            "{}, {}",
            "{},{},",
            "{} {}",
            "",
            '""',
        ]
        offer_lists = (
            " ".join(rng.choices([*viewed_ids[-18:], "T01"], k=pick([0, 3, 10, 14])))
            for _ in range(15)
        )
        lines = [
            header,
            *(
                pick(templates).format(pick(buyer_ids), offer_list)
                for offer_list in offer_lists
            ),
        ]
        return {
            "file_id": file_id,
            "delivery": "aBc"[file_id % 3],
            "body": pick(["\n", "\r\n"]).join(lines),
        }

    translations = [
        ("pref", "北県", "North"),
        ("pref", "北県", "North"),
        ("pref", "南県", "North"),
        ("pref", "西県", "島県"),
        ("pref", "島県", 'Isle; "far", é'),
        ("small_area_name", "北県", "North side"),
        ("genre", "食", "Food"),
        ("capsule_text", "食", "Snack"),
        ("capsule_text", "茶", "Tea"),
        ("big_area_name", "東", "East"),
        ("pref_office", "北県市", "North town"),
    ]
    return {
        "users": users,
        "roster": roster(sorted({*buyer_ids[3:], "u25", "nobody"})),
        "offers_train": train_offers,
        "offers_test": test_offers,
        "offer_areas_train": random_listings(
            ["forever"] * 2 + [row["offer_id"] for row in train_offers] + ["ghost"] * 2
        ),
        "offer_areas_test": random_listings(
            [row["offer_id"] for row in test_offers] * 2 + ["phantom"] * 2
        ),
        "purchases": purchases + purchases[:20],
        "visits": visits,
        "locations": LOCATIONS,
        "translations": [
            dict(zip(SCHEMAS["translations"], entry)) for entry in translations
        ],
        "offer_files": [
            {"file_id": n, "delivered_at": random_time(), "body": body}
            for n, body in enumerate(_FILES)
        ],
        "test_week_purchases": [
            make_purchase_line(
                "p", pick(buyer_ids), pick(viewed_ids[-19:]), pick(test_week)
            )
            for _ in range(120)
        ],
        "list_files": [
            *map(random_list_file, range(9, 0, -1)),
            {"file_id": 0, "delivery": "é", "body": ""},
        ],
    }


# Deliberately malformed offer files.
_FILES = [
    "",
    "COUPON_ID_hash,DISPFROM,DISPEND",
    '\ufeff"coupon_id_HASH",DISPFROM,dispend,NOTE,ken_name,pref_name,PRICE_RATE,USABLE_DATE_MON\r\n'
    'o01,2012-01-08,2012-01-09 12:00:00,"a, ""b""", 北県 ,ignored,+050,-1\r\n'
    "\r\n"
    'new,2012-02-29,2012-03-11 02:30:00,,"NA",,"",NA\r\n'
    "o02,2011-02-29,2012-01-09,,,,1,1\n"
    "o02,2012-01-08,2012-01-09,,,,1.0,1\n"
    "o02,2012-01-08,2012-01-09,,,,1,128\n"
    'o02,2012-01-08,2012-01-09,"open,,,1,1\n'
    "o02,2012-01-08,2012-01-09,,,,1\n"
    ",2012-01-08,2012-01-09,,,,1,1",
    "DISPFROM,DISPEND\n2012-01-08,2012-01-09\n",
]


def generate_tables_with_signal(seed: int = 11) -> dict[str, list[dict]]:
    """Generate clean tables in which users almost exclusively buy low-priced offers in their own prefecture."""
    rng = random.Random(seed)
    prefectures = [location["pref_name"] for location in LOCATIONS[:4]]
    users = [
        make_user(
            f"u{i:03}",
            sex_id=rng.choice(["f", "m", None]),
            age=rng.choice([20, 50, None]),
            pref_name=prefecture,
        )
        for i, prefecture in enumerate([*prefectures * 15, "nowhere"])
    ]

    def make_weekly_offers(prefix: str, start: datetime) -> list[dict]:
        return [
            offer(
                f"{prefix}-{rng.randrange(10**6):06}",
                start,
                start + 5 * DAY,
                pref_name=prefecture,
                discount_price=price,
            )
            | {
                "genre_name": rng.choice(["食", "美", prefix[0]]),
                "capsule_text": f"at {price}",
                "dispperiod": 5,
            }
            for prefecture in prefectures
            for price in (100, 200, 300, 5000, 6000, 7000, 8000)
        ]

    train_offers = [
        row
        for week in range(6)
        for row in make_weekly_offers(
            f"o{week}", datetime(2012, 6, 17, 12) - 7 * week * DAY
        )
    ]
    test_offers = make_weekly_offers("t", datetime(2012, 6, 24, 12))
    purchases, visits = [], []
    for user_row in users:
        for offer_row in train_offers:
            is_preferred = (
                offer_row["pref_name"] == user_row["pref_name"]
                and offer_row["discount_price"] < 1000
            )
            is_purchased = rng.random() < (0.8 if is_preferred else 0.005)
            event = (
                user_row["user_id"],
                offer_row["offer_id"],
                offer_row["dispfrom"] + rng.randrange(48) * HOUR,
            )
            if is_purchased:
                purchases.append(make_purchase_line(f"p{len(purchases)}", *event))
            if is_purchased or rng.random() < 0.3:
                visits.append(view(*event, int(is_purchased)))
    return {
        "users": users,
        "roster": roster(["nobody", *(row["user_id"] for row in users)]),
        "offers_train": train_offers,
        "offers_test": test_offers,
        "offer_areas_train": [
            make_listing(row["offer_id"], row["pref_name"], "centre")
            for row in train_offers
        ],
        "offer_areas_test": [
            make_listing(row["offer_id"], row["pref_name"], "centre")
            for row in test_offers
        ],
        "purchases": purchases,
        "visits": [
            *visits,
            view("u003", test_offers[0]["offer_id"], datetime(2012, 6, 23), 1),
        ],
        "locations": LOCATIONS,
        "test_week_purchases": [
            make_purchase_line(
                "q", user_row["user_id"], offer_row["offer_id"], offer_row["dispfrom"]
            )
            for user_row in users[:40]
            for offer_row in test_offers
            if offer_row["pref_name"] == user_row["pref_name"]
            and offer_row["discount_price"] < 1000
        ],
    }
