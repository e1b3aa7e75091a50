"""Builders for small retail test datasets. All rows, including malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.features.sales import SALE_ACTION_CODE
from tillcast.sources.schemas import SCHEMAS

at = datetime.fromisoformat


def make_item(item_id: int, sku: int | None, **overrides) -> dict:
    """Build a catalogue item row with sellable defaults, then apply `overrides`."""
    defaults = {"brand_id": 1, "type_id": 1, "enabled_for_sale": 1, "free_qty": 5}
    return {"item_id": item_id, "sku": sku, **defaults, **overrides}


def make_sale(
    event_id: int, item_id: int, timestamp: str, qty: int | None = 1, **overrides
) -> dict:
    event = {"event_id": event_id, "item_id": item_id, "action_code": SALE_ACTION_CODE}
    return {
        **event,
        "event_time": at(timestamp),
        "qty": qty,
        "loaded_at": at(timestamp),
        **overrides,
    }


def make_price_record(
    history_id: int, item_id: int, moment: str, price: float | None, **overrides
) -> dict:
    record = {"history_id": history_id, "item_id": item_id, "moment": at(moment)}
    return {**record, "price": price, "base_price": 1.0, **overrides}


def make_click(
    action_object: str | None, timestamp: str, action_type: str = "view"
) -> dict:
    event = {
        "action_object": action_object,
        "page_view_id": 1,
        "action_type": action_type,
    }
    return {**event, "event_date": at(timestamp).date(), "event_time": at(timestamp)}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_source_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all nine source tables. Omitted ones are empty, except for a default brand and type."""
    defaults = {
        "brand": [{"brand_id": 1, "brand_name": "plain"}],
        "item_type": [{"type_id": 1, "type_name": "goods"}],
    }
    for name in SCHEMAS:
        write_rows(
            folder / f"{name}.parquet", name, {**defaults, **tables}.get(name, [])
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, window boundaries, cycles and item key skew."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_item_id():
        return maybe_null(choice([1, rng.randint(1, 44), rng.randint(1, 44)]))

    def random_sku():
        return maybe_null(rng.randint(100, 130))

    def random_price():
        return maybe_null(
            choice([0.0, -3.0, 0.5, 9.99, 10.0, 10.0, 10.0000005, 12.5, 20.0, 2000.0])
        )

    def random_timestamp():
        day = datetime(2024, 7, 1) - timedelta(
            choice([rng.randint(-2, 9), rng.randint(-2, 95)])
        )
        time_offset = timedelta(
            minutes=choice([0, 0, 30, 60, 750, 1410]),
            microseconds=choice([0, 0, 1, -1]),
        )
        return maybe_null(day + time_offset)

    def random_sku_string():
        number = choice([100, rng.randint(100, 134)])
        malformed = [
            f"00{number}",
            f" +{number}\r\n",
            f"{number}.0",
            f"{number} ",
            "１００",
        ]
        edge_cases = [
            "",
            " \t",
            "1e3",
            "-0",
            "+",
            str(2**63 - 1),
            str(2**63 - 2),
            str(-(2**63)),
        ]
        return maybe_null(
            choice([str(number), str(number), choice(malformed), choice(edge_cases)])
        )

    def with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), k=len(rows) + len(rows) // 5
        )

    def random_size():
        return maybe_null(choice([0.0, 1.0, 1.0, 1.0, 2.5]))

    names = ["oak", "Oak", "oak ", "", "дуб", 'a, "b"']
    return {
        "brand": [
            {"brand_id": n, "brand_name": maybe_null(choice(names))}
            for n in range(1, 9)
        ],
        "item_type": [
            {
                "type_id": n,
                "type_name": maybe_null(choice(names)),
                "parent_type_id": parent,
            }
            for n, parent in enumerate([None, 1, 2, 3, 6, 7, 5, 5, 9, 99], start=1)
        ],
        "catalog_item": [make_item(1, 100, volume_liter=1.0)]
        + [
            make_item(
                n,
                random_sku(),
                brand_id=maybe_null(rng.randint(1, 9)),
                type_id=maybe_null(choice([4, 4, 8, rng.randint(1, 11)])),
                enabled_for_sale=maybe_null(choice([1] * 9 + [0])),
                free_qty=maybe_null(choice([3] * 9 + [0, -1])),
                width_cm=random_size(),
                weight_kg=random_size(),
                volume_liter=random_size(),
            )
            for n in range(2, 49)
            if n != 44
        ],
        "scoring_sku": with_duplicates(
            [{"sku": random_sku()} for _ in range(20)] + [{"sku": 133}]
        ),
        "nav_category": with_duplicates(
            [
                {"sku": random_sku(), "nav_category_id": maybe_null(rng.randint(1, 20))}
                for _ in range(45)
            ]
        ),
        "item_history": [
            {
                "history_id": n,
                "item_id": (
                    choice([random_item_id(), rng.randint(40, 47)])
                    if n % 9 == 0
                    else random_item_id()
                ),
                "moment": random_timestamp(),
                "special_price": choice([None, 0.0, random_price()]),
                "discount_on_special_price": maybe_null(choice([0, 1])),
                "item_discount": choice([None, 0.0, 0.0, 0.0, -5.0, 7.5, 10.0, 120.0]),
                "virtual_discount": choice([None, None, 0.0, 0.0, -5.0, 20.0]),
                "price": choice([10.0, random_price()]),
                "base_price": choice([4.0, 4.0, random_price()]),
            }
            for n in range(400)
        ],
        "order_event": with_duplicates(
            [
                {
                    "event_id": n,
                    "item_id": random_item_id(),
                    "action_code": maybe_null(choice([SALE_ACTION_CODE] * 5 + [7])),
                    "event_time": random_timestamp(),
                    "qty": maybe_null(choice([1, 1, 1, 2, 0, -1, -2, 40])),
                    "loaded_at": random_timestamp() or datetime(2024, 6, 24),
                }
                for n in range(1200)
            ]
        ),
        "competitor_price": with_duplicates(
            [
                {
                    "item_id": random_item_id(),
                    "price": random_price(),
                    "price_time": random_timestamp(),
                }
                for _ in range(900)
            ]
        ),
        "click_event": with_duplicates(
            [
                {
                    "action_object": random_sku_string(),
                    "page_view_id": maybe_null(rng.randint(1, 300)),
                    "action_type": maybe_null(
                        choice(["view", "to_cart", "increment", "TO_CART", ""])
                    ),
                    "event_date": (random_timestamp() or datetime(2024, 6, 30)).date(),
                    "event_time": random_timestamp(),
                }
                for _ in range(1500)
            ]
        ),
    }
