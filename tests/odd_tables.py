"""Small synthetic input tables covering the edge cases their schemas allow.

Values are sampled from short lists so that ties, zero sums, duplicate keys and nulls are common.
Keys are skewed: one customer, product and order each account for about a third of the order lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tillstar.schema import GEOGRAPHY_COLUMNS, STAR_TABLES

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a",
    "a ",
    "é",
    "e\u0301",
    'x,"y"\\',
    "007",
    "～",
    "𠮷",
]
AMOUNTS = [None, 0, 0, 10, 10, -10, 11, "0.005", "-0.005", "2.01", "99.9999", 1000]
DAYS = [
    *(
        "2021-06-15",
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-02-29",
        "2024-03-14",
    ),
    *(
        "2024-03-15",
        "2024-04-01",
        "2024-06-30",
        "2024-07-01",
        "2024-12-31",
        "2025-01-01",
    ),
    *(
        "2025-02-01",
        "2025-03-02",
        "2025-06-30",
        "2025-08-20",
        "2025-08-21",
        "2025-11-02",
    ),
]
CUSTOMERS = ["", " c1", "C1", "～", "𠮷", *(f"c{n}" for n in range(40))]
PRODUCTS = ["", "P1", *(f"p{n}" for n in range(9))]
PLACES = ["", "G1", *(f"g{n}" for n in range(5))]

VALID_FACT_RECORD = "k,o,2023-01-31,,2023-01-31 09:05:00,c,p,g,Air,2,-12.5,0,1".split(
    ","
)
# Deliberately malformed and boundary values, keyed by field index in VALID_FACT_RECORD.
FIELD_VARIANTS = {
    0: ["", '""', '"k""1"', 'k"1', '"k"1', '"k', ' "k"', '"a,b"', '""""', "k "],
    2: ["", "2023-02-30", "0000-01-01", "2023-1-31", "2023-01-31 ", '"2023-01-31"'],
    3: [
        *(
            "0001-01-01",
            "9999-12-31",
            "1582-10-10",
            "2023-01-31T00:00",
            "2023-01-31\u0085",
        ),
        *(
            "2024-02-29",
            "1900-02-29",
            "2023-04-31",
            "2023-11-31",
            "2023-13-01",
            "2023-01-00",
        ),
    ],
    4: [
        "2023-01-31 24:00:00",
        "2023-01-31 23:59:60",
        "2023-03-12 02:30:00",
        "2023-01-31",
    ],
    9: [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "+1",
        "1.0",
        "٣",
    ],
    10: [
        "1.23456",
        "1.",
        ".5",
        "1e3",
        "-0",
        "99999999999999.9999",
        "100000000000000",
        "ten",
    ],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(hot_key: object, other_keys: list) -> object:
        return hot_key if rng.random() < 1 / 3 else choice(other_keys)

    def make_timestamp(day: str) -> datetime:
        return datetime.fromisoformat(day) + timedelta(
            seconds=choice([0, 16200.5, 19800, 86399])
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_order_line() -> dict:
        day = choice(DAYS)
        return {
            "order_line_key": f"L{rng.randrange(900)}",
            "order_id": skewed_choice(
                "o0", [None, None, "", *(f"o{n}" for n in range(45))]
            ),
            "order_date": day,
            "ship_date": choice([None, day, *DAYS]),
            "order_timestamp": choice([None, make_timestamp(day), make_timestamp(day)]),
            "customer_key": skewed_choice("c0", CUSTOMERS),
            "product_key": skewed_choice("p0", PRODUCTS),
            "location_key": choice(PLACES),
            "ship_mode": choice([*TEXTS, "two\nlines", "cr\r\nlf", "cr\r"]),
            "quantity": choice([None, 0, 1, 2, 5, -1]),
            "sales_amount": choice(AMOUNTS),
            "discount_pct": choice(
                [None, 0, "0.15", "0.1501", "0.3", "0.5", 1, 15, "-0.1"]
            ),
            "profit_amount": choice(AMOUNTS),
        }

    def make_customer() -> dict:
        return {
            "customer_key": choice([*CUSTOMERS, "never-bought", "new"]),
            "customer_id": choice([*TEXTS, "É", *(f"id{n}" for n in range(90))]),
            "customer_name": choice(TEXTS),
            "segment": choice([None, "", "Retail", "retail", "Trade"]),
            "first_order_date": choice([None, None, *DAYS]),
            "customer_since_days": choice([None, 0, 7]),
        }

    def make_product() -> dict:
        return {
            "product_key": choice([*PRODUCTS, "unsold"]),
            "product_id": choice(TEXTS),
            "product_name": choice([*TEXTS, "long " * 2000]),
            "category": choice([None, "", "Devices", "Seating", "devices", "𠮷", "～"]),
            "sub_category": choice(TEXTS[:4]),
            "unit_cost": choice(AMOUNTS),
            "standard_price": choice(AMOUNTS),
        }

    def make_location() -> dict:
        return {
            name: choice([None, None, "", "a", "1:a", "-"])
            for name in GEOGRAPHY_COLUMNS
        }

    def make_export_row(row_id: int) -> dict:
        return {
            **make_location(),
            **dict(
                zip(("customer_name", "segment", "ship_mode"), rng.choices(TEXTS, k=3))
            ),
            **dict(
                zip(
                    ("product_name", "category", "sub_category"),
                    rng.choices(TEXTS, k=3),
                )
            ),
            "row_id": row_id,
            "order_no": choice([None, "", "w1", "w2"]),
            "ordered_at": choice([None, *map(make_timestamp, DAYS)]),
            "shipped_at": choice([None, *map(make_timestamp, DAYS)]),
            "customer_no": skewed_choice(2**62, [None, -1, 0, 1, 2, 3]),
            "sku": choice(TEXTS),
            "quantity": choice([None, 0, 1, 2, -1]),
            "amount": choice(AMOUNTS),
            "discount": choice([None, 0, "0.15", 1, 15]),
            "profit": choice(AMOUNTS),
        }

    def make_update_metadata(update_id: int) -> dict:
        return {"update_id": update_id, "sent_at": make_timestamp(choice(DAYS[-4:]))}

    def make_line_update(update_id: int) -> dict:
        key = {
            "order_line_key": skewed_choice("L1", [f"L{n}" for n in range(0, 1000, 12)])
        }
        if rng.random() < 0.3:
            return {**make_update_metadata(update_id), **key, "is_deleted": True}
        null_column = choice(
            ["order_date", "customer_key", "product_key", "location_key", *"-" * 12]
        )
        return {
            **make_order_line(),
            **make_update_metadata(update_id),
            **key,
            "is_deleted": False,
            null_column: None,
        }

    calendar = [date(2024, 1, 1) + timedelta(days=n) for n in range(731)]
    # Customers with a single order line create ties at quartile boundaries; some have null amounts.
    one_time_customers = [f"once{n}" for n in range(40)]
    return {
        "fact_sales": with_duplicates([make_order_line() for _ in range(400)])
        + [{**make_order_line(), "customer_key": key} for key in one_time_customers],
        "dim_customers": with_duplicates([make_customer() for _ in range(60)])
        + [{**make_customer(), "customer_key": key} for key in one_time_customers],
        "dim_products": with_duplicates([make_product() for _ in range(14)]),
        "dim_locations": with_duplicates(
            [{"location_key": choice(PLACES), **make_location()} for _ in range(8)]
        ),
        "dim_date": [
            {
                "date_key": day,
                "fiscal_year": choice([None, day.year]),
                "is_weekend": day.day == 1,
            }
            for day in calendar
            if day.month != 5 and (day.day < 3 or str(day) in DAYS[:-1])
        ],
        "order_export": with_duplicates([make_export_row(n) for n in range(150)]),
        "line_updates": with_duplicates([make_line_update(n) for n in range(200)]),
        "customer_updates": with_duplicates(
            [{**make_customer(), **make_update_metadata(n)} for n in range(30)]
        ),
        "marketing_spend": with_duplicates(
            [
                {
                    "spend_id": n // 2,
                    "spend_date": choice([None, *DAYS]),
                    "amount": choice(AMOUNTS),
                }
                for n in range(30)
            ]
        ),
        "csv_lines": csv_lines(_generate_edge_case_files()),
    }


def csv_lines(files: dict[tuple[str, str], list[str]]) -> list[dict]:
    """Build landing table rows from records keyed by (table, file name), adding a header per file."""
    lines = [
        {
            "table_name": table_name,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (table_name, file_name), records in files.items()
        for line_no, text in enumerate(["header", *records], start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _generate_edge_case_files() -> dict[tuple[str, str], list[str]]:
    valid_record = ",".join(VALID_FACT_RECORD)
    variants = [
        ",".join([*VALID_FACT_RECORD[:index], field, *VALID_FACT_RECORD[index + 1 :]])
        for index, fields in FIELD_VARIANTS.items()
        for field in fields
    ]
    variants += [
        "",
        valid_record + ",",
        valid_record[2:],
        "," * 12,
        '"' + 'ab""' * 20_000 + '"' + valid_record[1:],
    ]
    return {
        **{
            ("fact_sales", f"{n}.csv"): [valid_record, record]
            for n, record in enumerate(variants)
        },
        **{(table.name, "empty.csv"): [] for table in STAR_TABLES},
        ("Fact_Sales", "0.csv"): ["not a star table"],
        ("dim_date", "0.csv"): [
            "2023-01-31,Tue,Tuesday,31,1,January,1,2023,fAlSe,2023"
        ],
        ("dim_date", "1.csv"): ["2023-02-01,,,,,,,,yes,"],
        ("dim_locations", "0.csv"): ['g,,"",State," City, Old ",00123,'],
        ("dim_products", "0.csv"): ['p,1,"5"" nail\\",Tools,,0.0001,1', "p,1,,,,,"],
        ("dim_customers", "0.csv"): ["c,1,Name,Retail,2023-01-31,-0", ",1,,,,"],
    }
