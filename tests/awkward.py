"""Small edge-case feeds with many ties, nulls, duplicates and unusual strings.

All data here, including the corrupted values, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from dockledger.schemas import INVENTORY_FIELDS, ORDER_FIELDS

PRODUCTS = ["P1"] * 6 + [
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "P7",
    "P8",
    "p1",
    " P2",
    "NA",
    None,
]
CATEGORIES = ["Tools", "Tools", "TOOLS", "Paints, Coatings", "Café", " ", "", None]
SUPPLIERS = [
    *["Acme", "Acme", "acme ", 'Smith "& Sons"', "Back\\slash\\", "#1", None],
    *["\N{DELIVERY TRUCK}", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"],
]
WAREHOUSES = ["North", "North", "South", "East", "north", "null", None]
STATUSES = [
    *["Delivered", "Pending", "In Transit"] * 2,
    *["Delayed", "Cancelled", " pending\xa0", "\tDELIVERED", "cANCELLED", "in-transit"],
    *["2nd attempt", "won't\nload", "égaré", "  ", "none", "N/A", None],
]
ORDER_VALUES = {
    "product_id": PRODUCTS,
    "category": CATEGORIES,
    "supplier": SUPPLIERS,
    "warehouse": WAREHOUSES,
    "quantity": ["1", "2", "3", "7", " 7 ", "7.0", ".5", "1e1", "0", "-2"] * 3
    + ["8d", "1,200", "inf", "1e999", "", None],
    "unit_price": ["10", "10.00", "1.125", "0.285", "2.5", "0", "+4"] * 3
    + ["$4.20", "nan", " "],
    "discount": ["0", "0", "0.05", "0.1", "0.15", "1", "1.5", "-0.1", "10%", None],
    "order_date": [
        *[
            "2023-10-03",
            "2023-12-31",
            "2024-1-1",
            "2024-01-28",
            "2024-01-29",
            "2024-02-29",
        ],
        *[
            "2024-04-30",
            "2024-06-30",
            "2024-07-01",
            "2024-10-01",
            "2024-10-02",
            "2024-10-03",
        ],
        *[
            "2024-12-31",
            "2025-01-01",
            "2025-01-21",
            "1970-01-01",
            "2099-12-31",
            "1400-05-06",
        ],
        *["2023-02-29", "2024-01-06 10:00:00", None],
    ],
    "promised_delivery_days": ["3", "3", "5", "10", "7.0", " 4", "0", "2.5", None],
    "actual_delivery_days": [
        "3",
        "5",
        "10",
        "11",
        "12",
        "18",
        "0",
        "-1",
        "999",
        "soon",
        None,
    ],
    "status": STATUSES,
    "contact_email": [
        "a@example.com",
        " A@Example.com ",
        "b@example.com",
        "  ",
        "NULL",
        None,
    ],
}
STOCK_VALUES = {
    "product_id": [*PRODUCTS[4:], "P9"],
    "category": ["Tools"] * 8 + ["tools", None],
    "stock_on_hand": ["0", "5", "5", "9", "10", "10.0", "40", "-3", "few", None],
    "reorder_level": ["10"] * 8 + ["20", None],
    "unit_cost": ["4.5", "4.50"] * 4 + ["1.005", "free", None],
    "last_restocked": ["2024-1-5", "2024-11-30", "yesterday", None],
}

# The subset of the values above that cause a CSV file to be rejected.
FATAL_VALUES = {
    "2023-02-29",
    "2024-01-06 10:00:00",
    "2.5",
    "soon",
    "few",
    "free",
    "yesterday",
}


def _random_row(rng: random.Random, values: dict) -> dict:
    return {name: rng.choice(choices) for name, choices in values.items()}


def _random_order(rng: random.Random, num_ids: int) -> dict:
    """Generate a random order. About a third of orders share one ID to create a hot key."""
    order_id = rng.choices(
        [f"O{rng.randrange(num_ids)}", "HOT", "o1", "", None], [60, 33, 1, 3, 3]
    )
    order = {"order_id": order_id[0], **_random_row(rng, ORDER_VALUES)}
    if rng.random() < 0.03:
        order["quantity"] = rng.choice(["40", "300", "9999", "2500000"])
    return order


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick a timestamp from a small set so that ties are common. One falls in a DST gap."""
    days = rng.choice([-500, -70, -69, -40, -1, 0, 1, 7, 120, 215, 310])
    return datetime(2024, 3, 10, 2, 30) + timedelta(
        days, hours=rng.choice([-2.5, 0, 21.25])
    )


def _random_file_lines(rng: random.Random, feed_type: str) -> list[str]:
    columns = list(ORDER_FIELDS if feed_type == "orders" else INVENTORY_FIELDS)
    rng.shuffle(columns)
    fault = rng.choice(
        [None] * 6 + ["lost", "upper", "quote", "header", "long", "value", "bare"]
    )
    columns += rng.choice([[], ["note"], ["category"]])
    if fault == "lost":
        columns = columns[2:]

    def format_cell(cell: str | None) -> str:
        text = (cell or "").replace("\n", " ").replace('"', '""')
        return f'"{text}"' if set(text) & set('",') or rng.random() < 0.1 else text

    def format_line(cells: list) -> str:
        return ",".join(map(format_cell, cells))

    header = format_line(
        [name.upper() for name in columns] if fault == "upper" else columns
    )
    lines = [""] * rng.randrange(2) + [rng.choice(["", "\N{BYTE ORDER MARK}"]) + header]
    if fault == "header":
        lines[-1] += ',"open'
    for _ in range(rng.randrange(12)):
        row = (
            _random_order(rng, 60)
            if feed_type == "orders"
            else _random_row(rng, STOCK_VALUES)
        )
        cells = [row.pop(name, "extra") for name in columns]
        cells = [
            None if cell in FATAL_VALUES and fault != "value" else cell
            for cell in cells
        ]
        lines.append(format_line(cells[: rng.choice([99, 99, 99, 4, 0])]))
    extra = {"quote": ['a,b"c'], "long": ["," * len(columns)], "value": [header]}.get(
        fault, []
    )
    return ["", ""] if fault == "bare" else lines + extra


def generate_edge_case_feeds(seed: int = 11) -> dict[str, list[dict]]:
    """Generate shuffled rows for every feed, keyed by feed name."""
    rng = random.Random(seed)
    orders = [
        {
            "row_id": i * 10**9 - 5 * 10**9,
            "source_file": rng.choice(["a.csv", "b.csv", "A.csv"]),
            "received_at": _random_timestamp(rng),
            **_random_order(rng, 700),
        }
        for i in range(900)
    ]
    changes = [
        {
            "change_id": n,
            "op": rng.choice("UUUUIDd"),
            "changed_at": _random_timestamp(rng),
        }
        | _random_order(rng, 90)
        for n in range(400)
    ]
    snapshots = [
        {"row_id": n, "snapshot_date": date(2024, rng.randint(1, 12), 1)}
        | _random_row(rng, STOCK_VALUES)
        for n in range(200)
    ]
    feed_types = ["orders", "orders", "inventory"] * 16
    lines = [
        {"file_name": f"{feed_type}_{i}.csv", "line_text": text}
        for i, feed_type in enumerate(feed_types)
        for text in _random_file_lines(rng, feed_type)
    ]
    feeds = {
        "raw_orders": orders,
        "order_changes": changes + rng.sample(changes, 40),
        "raw_inventory": [
            {"row_id": n, **_random_row(rng, STOCK_VALUES)} for n in range(25)
        ],
        "inventory_snapshots": snapshots + rng.sample(snapshots, 20),
        "csv_lines": [{"line_id": i, **line} for i, line in enumerate(lines)],
        "product_catalog": [
            {"product_id": f"P{n}", "category": "Tools", "unit_price": 10.0}
            for n in (1, 2, 3, 99)
        ],
        "supplier_list": [
            {"supplier": name} for name in ("Acme", "Acne", 'Smith "& Son"')
        ],
        "warehouse_sites": [
            {
                "warehouse": "North",
                "territory": "AA",
                "latitude": 1.5,
                "longitude": -2.5,
            },
            {"warehouse": "South", "territory": None},
            {"warehouse": "Idle", "territory": "AA"},
            {"warehouse": "Remote", "territory": "BB"},
        ],
    }
    for rows in feeds.values():
        rng.shuffle(rows)
    return feeds
