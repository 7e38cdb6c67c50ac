"""Small test tables with many edge cases. All brands, prices and malformed lines are synthetic.

A third of the offers are identical, a third of the feed duplicates a single message, and every table is
shuffled across several files.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright import LAPTOP

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
CSV_HEADER = ",".join(LAPTOP.names)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
LAPTOP_FIELD_TYPES = [
    pa.string(),
    pa.float64(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.float64(),
    pa.float64(),
]
LAPTOP_COLUMNS = {
    "laptop_id": pa.int64(),
    **dict(zip(LAPTOP.names, LAPTOP_FIELD_TYPES)),
}
RECORD_COLUMNS = {"record_id": pa.int64(), **dict.fromkeys(LAPTOP.names, pa.string())}
CSV_COLUMNS = {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
FEED_COLUMNS = {
    "message_id": pa.int64(),
    "sent_at": TIMESTAMP_TYPE,
    "received_at": TIMESTAMP_TYPE,
    "line_text": pa.string(),
}

FREQUENT_OFFER = ["Norvo", 2.5, 16, 512, 15.6, 1.75, 1099.0]
RARE_BRANDS = [
    "norvo",
    "Norvo ",
    "",
    "NA",
    "nan",
    "Ré",
    "Re\u0301",
    "A, B",
    "x" * 12_000,
]
BRANDS = ["Norvo", "Quill", "Fixed", None] * 6 + RARE_BRANDS
EDGE_CASE_NUMBER_STRINGS = [
    *[
        "",
        " ",
        "NA",
        "null",
        "?",
        "nan",
        "NaN",
        " NAN\t",
        "inf",
        "+Inf",
        "-INFINITY",
        "infinite",
    ],
    *[
        "8.0",
        "8.",
        "8.7",
        "-8.7",
        "+08",
        " 8 ",
        "8\t",
        "\x0b8\x0c",
        "\x018",
        "8\x1f",
        "8\u00a0",
        "-0",
        "-0.0",
    ],
    *[
        "1e2",
        "1.2E+1",
        "1e",
        "e1",
        "1_0",
        "1 0",
        "8.0.0",
        "8.x",
        "2,6",
        "16GB",
        "$9",
        '15.6"',
        "８",
        "--8",
        "+",
        ".",
    ],
]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    ids = [-(2**63), 2**63 - 1, 0, *rng.sample(range(1, 10**6), 1497)]
    laptops = [[laptop_id, *_generate_typed_offer(rng)] for laptop_id in ids]
    laptops[0][1:] = laptops[1][1:] = FREQUENT_OFFER
    records = [[record_id, *_generate_text_offer(rng)] for record_id in ids[:1200]]
    records[2][3:5] = ["2147483648", "-99999999999999999999.5"]

    write_table(folder, "laptops", LAPTOP_COLUMNS, laptops)
    write_table(folder, "history_records", RECORD_COLUMNS, records)
    write_table(folder, "history_csv", CSV_COLUMNS, _generate_csv_rows(rng))
    write_table(folder, "feed_lines", FEED_COLUMNS, _generate_feed_rows(rng))
    write_table(folder, "price_models", *_models(rng))


def write_table(
    folder: Path,
    name: str,
    columns: dict[str, pa.DataType],
    rows: list[list],
    num_files: int = 3,
) -> None:
    rows = random.Random(name).sample(rows, len(rows))
    (folder / f"{name}.parquet").mkdir()
    for part in range(num_files):
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows[part::num_files]],
            pa.schema(columns),
        )
        pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")


def _generate_offer(rng: random.Random) -> list:
    if rng.random() < 1 / 3:
        return list(FREQUENT_OFFER)
    brand = rng.choice(BRANDS)
    speed = round(rng.uniform(1, 5), 1)
    weight = rng.uniform(0.8, 3)
    ram = rng.choice([0, -1, 4, 8, 16, 32])
    storage = rng.choice([128, 256, 512, 2000])
    screen = 13.3 if brand == "Fixed" else rng.choice([11.6, 13.3, 15.6, 17.3])
    price = (
        150 * speed**1.5
        + 20 * ram
        + 0.3 * storage
        + screen
        - 60 * weight
        + rng.gauss(0, 80)
    )
    price *= rng.choices([1, 0, -1, 10], [94, 2, 2, 2])[0] * (
        1.3 if brand == "Quill" else 1
    )
    return [brand, speed, ram, storage, screen, weight, round(price, 2)]


def _generate_typed_offer(rng: random.Random) -> list:
    offer = _generate_offer(rng)
    for field_index in range(1, 7):
        if rng.random() < 0.05 and offer[0] != "Fixed":
            missing_values = [None, None, math.nan, math.nan, math.inf, -math.inf]
            offer[field_index] = (
                None
                if LAPTOP_FIELD_TYPES[field_index] == pa.int32()
                else rng.choice(missing_values)
            )
    return offer


def _generate_text_offer(rng: random.Random) -> list:
    brand, *numbers = _generate_offer(rng)
    edge_cases = [None] * 10 + EDGE_CASE_NUMBER_STRINGS
    return [
        brand,
        *[
            rng.choice(edge_cases) if rng.random() < 0.1 else str(value)
            for value in numbers
        ],
    ]


def _maybe_corrupt_line(rng: random.Random, line: str) -> str:
    truncated = line if '"' in line else line[: len(line) // 2]
    corrupt_lines = [
        "",
        " \t",
        truncated,
        f"{line},",
        f"{line},{line}",
        CSV_HEADER,
        ",,,,,,",
        "," * 25_000,
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.1 else line


def _generate_csv_rows(rng: random.Random) -> list[list]:
    def format_field(text: str | None) -> str:
        text = text or ""
        return (
            f'"{text}"'
            if "," in text or ('"' not in text and rng.random() < 0.05)
            else text
        )

    def generate_lines(count: int) -> list[str]:
        return [
            _maybe_corrupt_line(
                rng, ",".join(map(format_field, _generate_text_offer(rng)))
            )
            for _ in range(count)
        ]

    files = [
        [CSV_HEADER.upper(), *generate_lines(600)],
        ["", "  ", "\t", f"\ufeff{CSV_HEADER}", *generate_lines(200)],
        [CSV_HEADER.replace(",", " , "), *generate_lines(100)],
        [",".join(f'"{name}"' for name in LAPTOP.names), *generate_lines(20)],
        [CSV_HEADER.replace("weight,price", "price,weight"), *generate_lines(20)],
        [f"{CSV_HEADER},", *generate_lines(20)],
        [CSV_HEADER.replace("screen", "ſcreen"), *generate_lines(5)],
        ["brand", *generate_lines(5)],
        generate_lines(30),
        [CSV_HEADER],
        ["", " "],
    ]
    return [
        [file_id, line_no, line]
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_feed_rows(rng: random.Random) -> list[list]:
    hour = timedelta(hours=1)
    delays = [hour / 3600] * 12 + [
        0 * hour,
        hour,
        hour + timedelta(microseconds=1),
        80 * hour,
        -300 * hour,
        None,
    ]
    rows = []
    for message_id in range(1000):
        received_at = START_TIME + timedelta(minutes=30 * rng.randrange(48 * 35))
        delay = rng.choice(delays)
        line = _maybe_corrupt_line(
            rng,
            ",".join(
                "nan" if text is None else text for text in _generate_text_offer(rng)
            ),
        )
        rows.append(
            [
                message_id,
                None if delay is None else received_at - delay,
                received_at,
                line,
            ]
        )
    duplicate_message = [
        -1,
        START_TIME + 99 * hour,
        START_TIME + 99 * hour,
        "Norvo,2.50,16.0,512,15.6,1.75,999",
    ]
    return rows + rng.choices(rows, k=60) + [duplicate_message] * 530


def _models(rng: random.Random) -> tuple[dict[str, pa.DataType], list[list]]:
    columns = {
        "model_id": pa.int64(),
        "deployed_at": TIMESTAMP_TYPE,
        "intercept": pa.float64(),
    }
    for name, dtype in zip(LAPTOP.features, LAPTOP_FIELD_TYPES[1:]):
        columns |= {f"{name}_fill": dtype} | {
            f"{name}_{suffix}": pa.float64() for suffix in ("mean", "std", "coef")
        }

    def generate_params(screen_std: float) -> list:
        fills = [2.7, 12, 600, 14.5, 1.8]
        stds = [0.9, 9.0, 500.0, screen_std, 0.5]
        coefs = [400, 200, 150, 30, -40]
        features = zip(
            fills,
            [fill + 0.25 for fill in fills],
            stds,
            [coef * rng.uniform(0.5, 2) for coef in coefs],
        )
        return [
            rng.uniform(900, 1300),
            *(value for feature in features for value in feature),
        ]

    # The model with the highest id has a constant feature and is not deployed last; two others share a deployment time.
    deployments = [(3, 2, 1.4), (9, 9, 0.0), (4, 20, 1.4), (5, 20, 1.5)]
    return columns, [
        [model_id, START_TIME + timedelta(days=day), *generate_params(std)]
        for model_id, day, std in deployments
    ]
