"""Small synthetic input tables covering the edge cases their schemas allow.

Values are sampled from short lists so that ties, duplicates and nulls occur in every combination.
Keys are skewed: one order and one customer each account for about a third of the rows. The
malformed lines are intentional.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daybook import ITEMS, ORDERS, RETURNS
from tests.rows import utc_timestamp, line

# Dates on both sides of the cutoffs used by the built-in queries.
FEED_DAYS = [
    f"2026-{day}"
    for day in "02-02 02-04 02-28 03-01 03-08 03-09 03-13 03-16 03-22 03-23 03-27 03-29".split()
]
DROP_DAYS = ["2026-03-29", "2026-03-30", "2026-03-31", "2026-04-02"]

ORDER_IDS = [None, "", "o1", " O1", "Ａ", "😀", *[f"O{n}" for n in range(60)]]
CUSTOMERS = [None, "", "c1", "unlisted", *[f"C{n}" for n in range(40)]]
PRODUCTS = [None, "", "p1", "P1 ", *[f"P{n}" for n in range(7)]]
STATUSES = [
    None,
    "",
    "paid",
    "x" * 2000,
    *["CREATED", "PAID", "SHIPPED", "CANCELLED"] * 2,
]
PRICES = [None, float("nan"), float("inf"), 0.0, -2.5, 1.005, 2.675, 10.0, 10.0, 1e9]
SOURCES = [None, "", "web", "shop"]
TIMESTAMP_STRINGS = [
    "2026-03-29 10:00:00",
    "2026-03-29T10:00:00",
    "2026-03-29T12:00:00.123456+02:00",
    "2026-03-28T23:30:00-05:30",
    "2026-02-30T10:00:00Z",
    "2026-03-29T25:00:00Z",
    "29/03/2026 10:00",
    "2026-03-29",
    "yesterday",
    "",
    1774778400,
]
MALFORMED_LINES = [
    "",
    " \t",
    "42",
    "null",
    "[{}]",
    "{}",
    '{"order_id":"O1',
    "{} {}",
    "{'a':1}",
    "?",
]


def build(seed: int) -> dict[str, pa.Table]:
    """Generate all input tables, keyed by table name."""
    chance = random.Random(seed)
    runs = [
        ("r1", 9, 1),
        ("r2", 500, 0),
        ("silent", 3, 0),
        ("idle", 0, 0),
        ("R1", 2**31 - 1, 5),
    ]
    return {
        "order_feed": _feed(chance, _random_order, ORDERS.schema),
        "item_feed": _feed(chance, _random_item, ITEMS.schema),
        "order_drops": _drops(chance, _random_order),
        "item_drops": _drops(chance, _random_item),
        "feed_runs": pa.table(
            {
                "run_id": [run[0] for run in runs],
                "process_date": FEED_DAYS[: len(runs)],
                "run_ts": ["2026-02-02T00:00:00"] * len(runs),
                "new_orders": pa.array([run[1] for run in runs], pa.int32()),
                "num_updates": pa.array([run[2] for run in runs], pa.int32()),
                "late_rate": [0.03] * len(runs),
                "dup_rate": [0.02] * len(runs),
            }
        ),
        "customer_pool": pa.Table.from_pylist(
            [
                {"customer_id": f"C{n}", "country": [None, "NA", "DE"][n % 3]}
                for n in range(45)
            ]
        ),
        "product_catalog": pa.Table.from_pylist(
            [
                {
                    "product_id": f"P{n}",
                    "product_name": "Thing",
                    "category": [None, "Parts", "Parts", ""][n % 4],
                    "unit_price": [10.0, 2.675, float("nan")][n % 3],
                }
                for n in range(1, 15)
            ]
        ),
        "events": pa.Table.from_pylist([_random_event(chance) for _ in range(200)]),
        "return_feed": _feed(chance, _random_return, RETURNS.schema),
        "erasure_requests": pa.Table.from_pylist(
            [
                {
                    "request_id": n,
                    "customer_id": customer,
                    "requested_at": utc_timestamp("08:00"),
                }
                for n, customer in enumerate(
                    [None, "", "c1", "nobody", "C5", *CUSTOMERS[9:16]]
                )
            ]
        ),
    }


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``<name>.parquet`` and return the output directory."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _instant(chance: random.Random, day: str):
    seconds = chance.choice(
        [None, 0, 0, -1e-6, 0.5, 59, 60, 86_400, -3 * 86_400, -86_400, 36_000]
    )
    return (
        None
        if seconds is None
        else utc_timestamp(f"{day} 00:00") + timedelta(seconds=seconds)
    )


def _skewed_choice(chance: random.Random, hot_value, candidates):
    return hot_value if chance.random() < 1 / 3 else chance.choice(candidates)


def _random_lineage(chance: random.Random, day: str) -> dict:
    return {
        "ingest_date": day,
        "run_id": chance.choice([None, "r1", "r2", "unlogged"]),
        "ingested_at": _instant(chance, day),
        "source_system": chance.choice(SOURCES),
    }


def _random_order(chance: random.Random, day: str) -> dict:
    order_id = _skewed_choice(chance, "O7", ORDER_IDS)
    default_customer = _skewed_choice(random.Random(str(order_id)), "C3", CUSTOMERS)
    return {
        "order_id": order_id,
        "customer_id": (
            default_customer if chance.random() < 0.9 else chance.choice(CUSTOMERS)
        ),
        "order_ts": _instant(chance, chance.choice(FEED_DAYS)),
        "status": chance.choice(STATUSES),
        "updated_ts": _instant(
            chance, _skewed_choice(chance, chance.choice(FEED_DAYS), [day])
        ),
        **_random_lineage(chance, day),
    }


def _random_item(chance: random.Random, day: str) -> dict:
    return {
        "order_item_id": chance.choice([None, "", *[f"I{n}" for n in range(400)]]),
        "order_id": _skewed_choice(chance, "O7", [*ORDER_IDS[:45], "unknown"]),
        "product_id": chance.choice(PRODUCTS),
        "qty": chance.choice([None, 0, -2, 1, 1, 3, 2**31 - 1]),
        "unit_price": chance.choice(PRICES),
        **_random_lineage(chance, day),
    }


def _random_return(chance: random.Random, day: str) -> dict:
    return {
        "return_id": chance.randrange(300),
        "order_item_id": _skewed_choice(
            chance, "I7", [None, "i1", *[f"I{n}" for n in range(400)]]
        ),
        "qty": chance.choice([None, 0, -2, 1, 3, 2**31 - 1]),
        "refunded_ts": _instant(chance, day),
        **_random_lineage(chance, day),
    }


def _random_event(chance: random.Random) -> dict:
    event_ts = _instant(chance, chance.choice(FEED_DAYS[3:5]))
    return {
        "event_id": chance.randrange(5),
        "ts": event_ts and event_ts.replace(tzinfo=None),
        "user_id": chance.choice([None, 1, 2]),
        "event_type": chance.choice([None, "view", "View"]),
        "value": chance.choice([None, float("nan"), 1.0]),
        "props": "{}",
    }


def _feed(chance: random.Random, make_row, schema) -> pa.Table:
    rows = [make_row(chance, chance.choice(FEED_DAYS)) for _ in range(500)]
    return pa.Table.from_pylist(
        rows + chance.choices(rows, k=60), to_arrow_schema(schema)
    )


def _corrupt_row(chance: random.Random, row: dict) -> dict:
    corruptions = [
        {
            "updated_ts": chance.choice(TIMESTAMP_STRINGS),
            "order_ts": chance.choice(TIMESTAMP_STRINGS),
        },
        {"ingested_at": chance.choice(TIMESTAMP_STRINGS)},
        {
            "ingest_date": chance.choice(
                [None, "2026-01-01", f"{row['ingest_date']} ", 20260329]
            )
        },
        {
            "qty": chance.choice(["3", 2.5, 2**31, True]),
            "unit_price": chance.choice(["1.5", 7]),
        },
        {"order_id": 12345},
        {},
    ]
    corrupted = {
        **row,
        **{k: v for k, v in chance.choice(corruptions).items() if k in row},
    }
    if row["ingest_date"] == DROP_DAYS[-1]:
        extra_fields = [
            {"coupon_code": "SAVE", "gift_note": 'für "dich"\n😀', "Status": "other"},
            {
                "shipping": {"method": "post", "fee": chance.choice([0, 4.5])},
                "tags": ["a", 1],
            },
        ]
        corrupted.update(chance.choice(extra_fields))
    return {
        name: value
        for name, value in corrupted.items()
        if str(value) not in ("nan", "inf")
    }


def _drops(chance: random.Random, make_row) -> pa.Table:
    lines = []
    for day in DROP_DAYS:
        rows = [_corrupt_row(chance, make_row(chance, day)) for _ in range(60)]
        lines += [(day, line(row)) for row in [*rows, *rows[:3], *MALFORMED_LINES]]
    lines.append(("2026-04-03", line({"order_id": "O1", "ingest_date": "2026-04-02"})))
    lines.append(
        ("2026-04-04", line({"orderId": "O1", **_random_lineage(chance, "2026-04-04")}))
    )
    lines.append(("2026-04-05", ""))
    chance.shuffle(lines)
    return pa.Table.from_pylist(
        [
            {
                "line_id": n,
                "folder_date": day,
                "file_name": f"f{n % 2}.json",
                "line_text": text,
            }
            for n, (day, text) in enumerate(lines)
        ]
    )
