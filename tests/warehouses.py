"""Build small Parquet warehouses for tests. All names, purchases and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_RAW_LINE_FIELDS = {"file_id": _ID, "line_no": _ID, "raw_line": _TEXT}
_VECTOR_FIELDS = {"model_rank": pa.int32(), "features": pa.list_(pa.float32())}

SCHEMAS = {
    "card_transactions": {
        "user_id": _ID,
        "last_name": _TEXT,
        "first_initial": _TEXT,
        "memo": _TEXT,
        "amount": _NUMBER,
        "vendor": _TEXT,
        "txn_date": pa.date32(),
        "item_id": _ID,
        "category": _TEXT,
        "received_at": _TIME,
    },
    "wide_lines": _RAW_LINE_FIELDS,
    "compact_lines": _RAW_LINE_FIELDS,
    "rating_lines": _RAW_LINE_FIELDS,
    "catalog_lines": {"line_no": _ID, "raw_line": _TEXT},
    "category_catalog": {"item_id": _ID, "description": _TEXT},
    "offer_requests": {"user_id": _ID, "requested_at": _TIME},
    "stored_offers": {"user_id": _ID, "mcc": _TEXT, "rating": _NUMBER},
    "user_factors": {"user_id": _ID, **_VECTOR_FIELDS},
    "item_factors": {"item_id": _ID, **_VECTOR_FIELDS},
}

HOT_USER_ID = 7
# The int64 bounds, adjacent IDs that are equal as doubles, and IDs that collide when truncated to 32 bits.
EDGE_CASE_IDS = [-(2**63), -5, 2**32 + 1, 2**63 - 2, 2**63 - 1]
USER_IDS = [*range(30), *EDGE_CASE_IDS]
ITEM_IDS = [*range(11), *EDGE_CASE_IDS]
TEXTS = [
    "TEA",
    "tea",
    " TEA",
    "CAFÉ",
    "ROPE",
    "𝒵ITHERS",
    "ｚithers",
    'PIPE 3" \\',
    "",
    None,
]
NAMES = [
    "Alder",
    " ALDER ",
    "alder",
    "Ålder",
    "ÅLDER",
    "Van Birch",
    "Van  Birch",
    "  ",
    "",
    None,
]
AMOUNTS = [
    5.0,
    5.0,
    5.0,
    -5.0,
    7.25,
    -7.25,
    -3.0,
    0.0,
    -0.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
]
DAYS = [
    *(date(2024, month, day) for month in (1, 2, 3, 9, 10, 12) for day in (1, 29)),
    *(
        date(2024, 9, 30),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(1970, 1, 1),
        date(2042, 1, 1),
    ),
]
INVALID_FIELD_VALUES = {
    "user": ["", "x", "1.0", str(2**63), "٣", "\t3"],
    "item": ["", " ", "1e3", str(-(2**63) - 1), "+-1"],
    "amount": ["", "$5", "5D", "NaN", "Infinity", "1e999", ".", "0x10"],
    "day": [
        "",
        "02/30/2025",
        "2/29/2025",
        "3/4/25",
        "2025-03-04",
        " 3/4/2025",
        "3/4/2025T00:00",
        "13/1/2025",
    ],
}


def write_warehouse(warehouse_dir, **tables):
    """Write each table's row tuples to Parquet. Tables that are not provided are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            warehouse_dir / f"{name}.parquet",
        )
    return warehouse_dir


def _generate_transactions(rng):
    rows = []
    for _ in range(450):
        user_id = (
            HOT_USER_ID
            if rng.random() < 1 / 3
            else rng.choice([*USER_IDS[:24], *EDGE_CASE_IDS, None])
        )
        item_id = rng.choice([*ITEM_IDS[(user_id or 0) % 2 :: 2], ITEM_IDS[0], None])
        txn_date = rng.choice([*DAYS, None])
        transaction = (
            *(
                user_id,
                rng.choice(NAMES),
                rng.choice(["A", None]),
                rng.choice(["", "a|b", None]),
            ),
            *(
                rng.choice(AMOUNTS),
                rng.choice(["SHOP", "shop", None]),
                txn_date,
                item_id,
                rng.choice(TEXTS),
            ),
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            delay = timedelta(days=rng.choice([1, 7, 8, 100]), hours=23)
            rows.append(
                (
                    *transaction,
                    datetime.combine(txn_date or DAYS[0], datetime.min.time()) + delay,
                )
            )
    received_at = datetime(2024, 11, 2)
    placeholder_user_row = (
        0,
        None,
        None,
        None,
        1.0,
        None,
        DAYS[0],
        99,
        None,
        received_at,
    )
    new_user_and_item_row = (
        24,
        "Cedar",
        "C",
        None,
        1.0,
        None,
        date(2024, 11, 1),
        98,
        None,
        received_at,
    )
    null_item_row = (
        25,
        "Cedar",
        "C",
        None,
        1.0,
        None,
        DAYS[0],
        None,
        None,
        received_at,
    )
    return [*rows, placeholder_user_row, new_user_and_item_row, null_item_row]


def _assign_lines_to_files(rng, lines, valid_lines):
    """Randomly assign lines to files, add one file of ``valid_lines``, and number the lines in each file."""
    files = {100: [], 200: [], 2**40: []}
    for line in lines:
        files[rng.choice(list(files))].append(line)
    files[300] = valid_lines
    return [
        (file_id, line_no, line)
        for file_id, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]


def _generate_transaction_lines(rng, template):
    def make_line(**overrides):
        fields = {
            "user": rng.choice(["{}", " {} ", "{:+}", "{:03}"]).format(
                rng.choice([HOT_USER_ID] * 9 + USER_IDS)
            ),
            "item": rng.choice([*ITEM_IDS, 97]),
            "amount": rng.choice(["5", "5.", ".75", "-5.0E-4", " 1e+3 ", "0", "-0"]),
            "day": rng.choice(
                ["03/04/2025 12:00:00 AM", "3/4/2025", "2/29/2024 x y", "1/31/2025 "]
            ),
            "text": rng.choice(TEXTS) or "",
        }
        return template.format(**fields | overrides) + rng.choice(
            ["", "", ",", ",extra"]
        )

    invalid_field_lines = [
        make_line(**{field: value})
        for field, values in INVALID_FIELD_VALUES.items()
        for value in values
    ]
    malformed_lines = [
        "",
        "   ",
        "1;2;3",
        template.replace("{", "").replace("}", ""),
        make_line()[:9],
        make_line(user="x", day="x"),
    ]
    valid_lines = [make_line() for _ in range(150)]
    return _assign_lines_to_files(
        rng,
        [*valid_lines, *valid_lines[:20], *invalid_field_lines, *malformed_lines],
        [make_line() for _ in range(10)],
    )


def _factors(np_rng, ids):
    rows = []
    for rank in (8, 10, 12):
        vectors = np_rng.normal(0.1, 0.4, (len(ids), rank)).astype(np.float32)
        vectors[2] = 0
        vectors[[4, 5, -1]] = vectors[3]
        rows += [
            (id_, rank, vector) for id_, vector in zip(ids, vectors) if id_ != rank - 2
        ]
    return rows


def write_edge_case_warehouse(warehouse_dir, seed=1):
    """Write a small warehouse with frequent nulls, duplicates, ties, extreme IDs and malformed lines."""
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    rating_lines = [
        f"{rng.choice(USER_IDS)},{rng.choice(ITEM_IDS)},{rng.choice(['1', '2.5', ' 5.0E-4 ', '.3', '0', '-1', '3,x'])}"
        for _ in range(260)
    ]
    catalog_lines = [
        f"{rng.choice([*ITEM_IDS[2:], 500])},{rng.choice(TEXTS) or ''}"
        for _ in range(22)
    ]
    catalog_lines += ["id,description", "", "x,TEA", " +4 ", "5,CUT,SHORT"]
    return write_warehouse(
        warehouse_dir,
        card_transactions=_generate_transactions(rng),
        wide_lines=_generate_transaction_lines(
            rng, "{user},a,b,c,Alder,A,{text},{amount},{text},{day},d,{text},{item}"
        ),
        compact_lines=_generate_transaction_lines(
            rng, "{user},Alder,A,{text},{amount},{text},{day},{item},{text}"
        ),
        rating_lines=_assign_lines_to_files(
            rng,
            [*rating_lines, "user,item,rating", "", "1,2", "1,2,NaN"],
            ["1,2,3", "1,2,0.5"],
        ),
        catalog_lines=enumerate(catalog_lines, 1),
        category_catalog=[
            (rng.choice([*ITEM_IDS[1:], 501]), rng.choice(TEXTS)) for _ in range(22)
        ],
        offer_requests=[
            (
                rng.choice([HOT_USER_ID] * 9 + [*USER_IDS[::2], 777, None]),
                datetime(2025, 4, rng.randint(1, 3), hour),
            )
            for hour in [*range(24)] * 3
        ],
        stored_offers=[
            (
                rng.choice([HOT_USER_ID] * 5 + [*USER_IDS[::3], 777]),
                rng.choice([*TEXTS, "GONE"]),
                rng.choice([0.5, -1.0]),
            )
            for _ in range(130)
        ],
        user_factors=_factors(
            np_rng, [*USER_IDS[:18], 26, 27, 888, *EDGE_CASE_IDS[::2]]
        ),
        item_factors=_factors(np_rng, [*ITEM_IDS[:10], 99, 502, *EDGE_CASE_IDS]),
    )


def write_single_row_warehouse(warehouse_dir):
    """Write a warehouse with one customer, one category and one row per table (one per rank for factor tables)."""
    timestamp = datetime(2025, 4, 1)
    vectors = [(1, rank, [0.5] * rank) for rank in (8, 10, 12)]
    return write_warehouse(
        warehouse_dir,
        card_transactions=[
            (1, "Alder", "A", "", 5.0, "SHOP", DAYS[0], 1, "TEA", timestamp)
        ],
        wide_lines=[(1, 1, "1,a,b,c,Alder,A,,5,SHOP,3/4/2025,d,TEA,1")],
        compact_lines=[(1, 1, "1,Alder,A,,5,SHOP,3/4/2025,1,TEA")],
        rating_lines=[(1, 1, "1,1,1")],
        catalog_lines=[(1, "1,TEA")],
        category_catalog=[(1, "TEA")],
        offer_requests=[(1, timestamp)],
        stored_offers=[(1, "TEA", 0.5)],
        user_factors=vectors,
        item_factors=vectors,
    )
