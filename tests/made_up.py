"""Synthetic raw tables for tests, including fictional review comments and deliberately corrupted files."""

import random
from datetime import datetime, timedelta

from tallyhouse.sources.schemas import (
    CSV_SOURCES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
    UPLOADS,
    Table,
)
from tests.support import Rows, to_csv_text

parse_ts = datetime.fromisoformat


def make_order(
    order_id,
    customer_id,
    status,
    purchased_at,
    delivered_at=None,
    estimated_delivery=None,
) -> tuple:
    purchased_at, delivered_at, estimated_delivery = (
        ts and parse_ts(ts) for ts in (purchased_at, delivered_at, estimated_delivery)
    )
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


def item(
    order_id, order_item_id, product_id, seller_id="s1", price=10.0, freight=1.0
) -> tuple:
    return order_id, order_item_id, product_id, seller_id, None, price, freight


def update(update_id: int, changed_at: str, order_row: tuple) -> tuple:
    return update_id, parse_ts(changed_at), parse_ts(changed_at), *order_row


def five_orders() -> dict[Table, Rows]:
    """Build a dataset small enough to calculate every model's expected output by hand."""
    return {
        ORDERS: [
            make_order(
                "o1", "c1", "delivered", "2018-01-06 12:00", "2018-01-10", "2018-01-10"
            ),
            make_order(
                "o2", "c2", "delivered", "2018-01-07", "2018-01-12 06:00", "2018-01-12"
            ),
            make_order("o3", "c1", "canceled", "2018-02-01", None, "2018-02-11"),
            make_order("o4", "unknown", "shipped", "2018-02-02", None, "2018-02-12"),
            make_order("o5", "c1", "created", None),
        ],
        ITEMS: [
            item("o1", 1, "p1", "s1", 10.0, 1.0),
            item("o1", 2, "p1", "s1", 20.0, 2.0),
            item("o1", 3, "p2", "s1", 30.0, 3.0),
            item("o2", 1, "p1", "s2", 40.0, 4.0),
            item("o2", 1, "p1", "s2", 40.0, 4.0),
            item("o4", 1, "p3", "s2", -5.0, 1.0),
            item("o5", 1, "p1", "s1", 99.0, 9.0),
        ],
        PRODUCTS: [
            ("p1", "cat_a", *[1] * 7),
            ("p2", "cat_b", *[2] * 7),
            ("p3", None, *[3] * 7),
        ],
        TRANSLATION: [("cat_a", "alpha")],
        CUSTOMERS: [
            ("c1", "u1", "01000", "city1", "SP"),
            ("c2", "u1", "01000", "city1", "SP"),
        ],
        SELLERS: [("s1", "01000", "city1", "SP"), ("s2", "01000", "city1", "SP")],
        PAYMENTS: [
            ("o1", 1, "voucher", 1, 16.0),
            ("o1", 2, "credit_card", 1, 50.0),
            ("o2", 1, "boleto", 1, 22.0),
            ("o2", 2, "voucher", 1, 22.0),
            ("o3", 1, "voucher", 1, 7.0),
        ],
        REVIEWS: [
            ("r1", "o1", 5, None, None, None, None),
            ("r2", "o1", 4, None, None, None, None),
            ("r3", "o2", 1, None, 'late,\n"very",o1,1', None, None),
        ],
    }


def make_edge_case_tables(seed: int, num_orders: int = 120) -> dict[Table, Rows]:
    """Generate random low-cardinality tables, so that nulls, ties, duplicate keys and boundary values are common."""
    rng = random.Random(seed)
    # The first two dates are DST transitions in São Paulo: a skipped hour and a repeated hour, respectively.
    days = [
        parse_ts(day)
        for day in (
            "2017-10-15",
            "2018-02-17 23:30",
            "2017-11-30 23:45",
            "2018-01-15",
            "2018-10-01",
        )
    ]
    offsets = [
        timedelta(seconds=s)
        for s in (0, 0, 0.6, 1800, 1800.5, -3600, 86400, 5 * 86400 + 0.2, 30 * 86400)
    ]
    cities = [
        "São João",
        "sao  joao",
        "SÃO-JOÃO ",
        "São\nJoão",
        "vila",
        "Vila",
        "v" * 101,
        " ",
    ]
    states = ["SP", "SP", "RJ", "sp", " SP"]
    zips = ["01000", "02000", "03000", "99999"]
    categories = ["casa", "Casa", "casa ", "jardim", "lazer"]

    def pick(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def pick_id(prefix: str, count: int):
        return pick(*[f"{prefix}{number}" for number in range(count)])

    def pick_timestamp_near(day: datetime):
        return pick(*[day + offset for offset in offsets])

    def pick_timestamp():
        return pick_timestamp_near(rng.choice(days))

    def pick_amount():
        return pick(0.0, 9.99, 9.99, 10.0, 10.01, 10.004, 12.5, -3.0, 4000.0)

    def make_order_row() -> tuple:
        day = rng.choice(days)
        status = pick(
            "delivered", "delivered", "DELIVERED", "shipped", "canceled", "unavailable"
        )
        return (
            pick_id("o", num_orders),
            pick_id("c", 40),
            status,
            *[pick_timestamp_near(day) for _ in range(5)],
        )

    def make_item_row() -> tuple:
        return (
            pick_id("o", num_orders),
            pick(1, 2, 3),
            pick_id("p", 30),
            pick_id("s", 14),
            pick_timestamp(),
            pick_amount(),
            pick_amount(),
        )

    def make_review_row() -> tuple:
        message = pick("chegou quebrado", "muito bom 😀", 'a, "b"\n\nc\\', "  ")
        return (
            pick_id("r", 30),
            pick_id("o", num_orders),
            pick(0, 1, 2, 4, 5, 10),
            pick("ok"),
            message,
            pick_timestamp(),
            pick_timestamp(),
        )

    def make_geolocation_row() -> tuple:
        return (
            pick(*zips[:3]),
            pick(-23.5, -22.0, -5.25, 23.5, 95.0),
            pick(-46.6, -43.0, -35.1, 200.0),
            "vila",
            "SP",
        )

    row_factories = {
        ORDERS: (num_orders, make_order_row),
        ITEMS: (3 * num_orders, make_item_row),
        CUSTOMERS: (
            60,
            lambda: (
                pick_id("c", 40),
                pick_id("u", 15),
                pick(*zips),
                pick(*cities),
                pick(*states),
            ),
        ),
        PRODUCTS: (
            45,
            lambda: (
                pick_id("p", 30),
                pick(*categories),
                *[pick(0, 1, 20, 500) for _ in range(7)],
            ),
        ),
        SELLERS: (
            20,
            lambda: (pick_id("s", 14), pick(*zips), pick(*cities), pick(*states)),
        ),
        PAYMENTS: (
            2 * num_orders,
            lambda: (
                pick_id("o", num_orders),
                pick(1, 2),
                pick("boleto", "voucher"),
                pick(1, 6),
                pick_amount(),
            ),
        ),
        REVIEWS: (2 * num_orders, make_review_row),
        TRANSLATION: (6, lambda: (pick(*categories), pick("home", "garden", "Home"))),
        GEOLOCATION: (40, make_geolocation_row),
    }
    tables = {
        table: [make_row() for _ in range(count)]
        for table, (count, make_row) in row_factories.items()
    }
    tables[ORDER_UPDATES] = [
        (update_id, pick_timestamp() or days[0], days[-1], *make_order_row())
        for update_id in range(2 * num_orders)
    ]
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 6)
        rng.shuffle(rows)
    return tables | {UPLOADS: _make_uploads(tables, rng)}


def make_skewed_tables(rows_per_hot_key: int = 1200) -> dict[Table, Rows]:
    """Generate edge-case tables in which every join key is skewed towards one value.

    One order has most items and reviews, and one row each of the orders, customers, products and sellers is heavily
    duplicated. Hot keys never join to each other, so the enriched table stays small.
    """
    tables = make_edge_case_tables(seed=2)
    answered_at = parse_ts("2017-10-01")
    tables[ORDERS] += [
        make_order("bulk", "c1", "delivered", "2018-01-02", "2018-01-09", "2018-01-10")
    ]
    tables[ITEMS] += [
        item("bulk", line // 2, f"p{line % 31}", f"s{line % 15}", line / 4)
        for line in range(rows_per_hot_key)
    ]
    tables[REVIEWS] += [
        (f"b{n}", "bulk", 1 + n % 5, None, None, None, answered_at + timedelta(n))
        for n in range(300)
    ]

    tables[ORDERS] += [
        make_order("resent", "c2", "shipped", "2018-01-03")
    ] * rows_per_hot_key
    tables[ORDERS] += [
        make_order("a", "copied", "shipped", "2018-01-04"),
        make_order("b", None, "shipped", "2018-01-05"),
    ]
    tables[ITEMS] += [item("b", 1, "copied", None), item("b", 2, None, "copied")]
    tables[CUSTOMERS] += [("copied", "u1", "01000", "vila", "SP")] * rows_per_hot_key
    tables[PRODUCTS] += [("copied", "casa", *[1] * 7)] * rows_per_hot_key
    tables[SELLERS] += [("copied", "01000", "vila", "RJ")] * rows_per_hot_key
    return tables


def _make_uploads(tables: dict[Table, Rows], rng: random.Random) -> Rows:
    """Serialise the tables as CSV uploads, with malformed records, duplicate file names and unrelated files."""
    malformed_values = [
        "n/d",
        "47,35",
        "1.0",
        "99999999999",
        "2018-02-30 09:15:00",
        "17/03/2018 14:05",
        "2018-03-04",
    ]

    def make_csv_record(row: tuple) -> list:
        separator = rng.choice(" T")
        fields = [
            (
                value.isoformat(separator, "seconds")
                if isinstance(value, datetime)
                else value
            )
            for value in row
        ]
        if rng.random() < 0.1:
            fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
        return rng.choices([fields, fields[:-1], [*fields, "surplus"]], [18, 1, 1])[0]

    files = [
        ("notes.txt", None, "olá"),
        ("stray.csv", None, "a,b\n1,2\n"),
        ("empty.csv", ORDERS.name, ""),
    ]
    for table in CSV_SOURCES:
        files.append((f"{table.name}_header.csv", table.name, ",".join(table.columns)))
        for part, suffix in enumerate(["_1.csv", "_2.csv", "_2.csv", "_3.CSV"]):
            text = to_csv_text(
                [table.columns, *map(make_csv_record, tables[table][part % 2 :: 2])],
                rng.choice(["\n", "\r\n"]),
            )
            text = rng.choice(
                [
                    text,
                    "﻿" + text,
                    text + "\n",
                    text.removesuffix("\n").removesuffix("\r"),
                ]
            )
            files.append((table.name + suffix, table.name, text))
    rng.shuffle(files)
    upload_times = [parse_ts("2018-03-01"), parse_ts("2018-03-02")]
    return [
        (upload_id, name, table, rng.choice(upload_times), text)
        for upload_id, (name, table, text) in enumerate(files)
    ]
