"""Generate random tables constrained only by the schema. All values, including corrupted ones, are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tiffin.schema import (
    BIGINT,
    FEED_COLUMNS,
    FEED_FIELDS,
    FLAG,
    FOREIGN_KEYS,
    INT,
    TABLES,
    TEXT,
    TIME,
    Field,
)

_LABELS = [
    *(
        "Bike",
        "BIKE",
        "bíke",
        "bi\u0301ke",
        "Bike ",
        "Rainy",
        "RAINY",
        "sunny",
        "unknown",
        "UNKNOWN",
        "null",
    ),
    *(
        "",
        " ",
        "it's",
        "a\\b",
        '"q"',
        "a,b",
        "a:b",
        "%41",
        "${x}",
        "\u0301",
        "🌶",
        "￮",
        "é" * 20,
    ),
]
_IDS = {
    "order_id": [
        *(f"O{number}" for number in range(90)),
        "",
        " O1",
        "o1",
        "a'b",
        "\\",
        "🌶" * 20,
    ],
    "customer_id": [
        "CUST000001",
        "cust000001",
        "CÚST000001",
        "",
        "x'y",
        *(f"C{number}" for number in range(25)),
    ],
    "order_item_id": list(range(-1000, -5)),
    "restaurant_id": [*range(1, 8), 0, 2**53, 2**53 + 1, -(2**63), 2**63 - 1],
}
_LOOKUP_IDS = [*range(8), -3, 2**53, 2**53 + 1, -(2**63)]
_EDGE_TIMES = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59),
    datetime(9999, 12, 31),
]

_NULL_FRACTION = 0.12


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the warehouse tables and the three raw inputs."""
    rng = random.Random(seed)
    tables = {
        name: _generate_table_rows(rng, table.fields) for name, table in TABLES.items()
    }
    positions = [*rng.sample(range(-(10**6), 10**6), 300), -(2**63), 2**63 - 1]
    tables["order_feed"] = [
        (
            position,
            rng.choice([-(2**31), 7]),
            *(_generate_raw_field(rng, column) for column in FEED_COLUMNS),
        )
        for position in positions
    ]
    lines = [
        (name, line)
        for name in ("a.csv", "A.csv", "..", "x=1/y", "🌶", "￮")
        for line in _generate_csv_lines(rng)
    ]
    tables["feed_lines"] = [(7 * index - 50, *line) for index, line in enumerate(lines)]
    tables["key_changes"] = [_generate_change(rng) for _ in range(90)]
    return tables


def _generate_table_rows(rng: random.Random, fields: tuple[Field, ...]) -> list[tuple]:
    rows = [
        tuple(
            (
                _generate_value(rng, field)
                if field.required or rng.random() > _NULL_FRACTION
                else None
            )
            for field in fields
        )
        for _ in range(min(2 * len(_IDS.get(fields[0].name, _LOOKUP_IDS)), 300))
    ]
    return list({row[0]: row for row in rows}.values())


def _generate_value(rng: random.Random, field: Field) -> object:
    is_edge_case = rng.random() < 0.15
    if field.name in _IDS or field.data_type == BIGINT:
        ids = _IDS.get(field.name, _LOOKUP_IDS)
        return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)
    if field.data_type == TEXT:
        return rng.choice(_LABELS)
    if field.data_type == FLAG:
        return rng.random() < 0.5
    if field.data_type == INT:
        return rng.choice([0, -1, 2**31 - 1, -(2**31)] if is_edge_case else [1, 2, 3])
    if field.data_type == TIME:
        typical_time = datetime(2023, 8, 1) + timedelta(
            hours=rng.randrange(0, 2400, rng.choice([1, 240]))
        )
        return rng.choice(_EDGE_TIMES) if is_edge_case else typical_time
    max_unscaled = 10**field.data_type.precision - 1
    unscaled = (
        rng.choice([max_unscaled, -max_unscaled, 0, 1499, 1500, 6000, 8000])
        if is_edge_case
        else rng.randrange(-500, 9000)
    )
    return Decimal(unscaled).scaleb(-field.data_type.scale)


def _generate_raw_field(rng: random.Random, column: str) -> str | None:
    if rng.random() < _NULL_FRACTION:
        return rng.choice([None, "", "NA", "nan", "\u3000\t"])
    field = FEED_FIELDS[column]
    text = str(_generate_value(rng, field))
    if field.data_type == TEXT and rng.random() < 0.4:
        text = rng.choice(
            [f"N{text}", f"N{text}", "NÉW", "new", "x" * 200, "y" * 19 + " z"]
        )
    elif rng.random() < 0.1:
        text = rng.choice(
            [f"{text}e1", f"{text}.5", f"{text}5", f"+{text}", "1e40", "x"]
        )
    return rng.choice([text] * 8 + [f" {text}\n", f"\u00a0{text}\u2003"])


def _generate_csv_lines(rng: random.Random) -> list[str]:
    def maybe_quote(text: str) -> str:
        needs_quotes = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < (0.98 if needs_quotes else 0.05)
            else text
        )

    header = rng.sample(FEED_COLUMNS, rng.choice([28, 31, 31])) + rng.choice(
        [[], ["age"]]
    )
    records = [
        ",".join(
            maybe_quote((_generate_raw_field(rng, column) or "").rstrip("\n"))
            for column in header
        )
        for _ in range(25)
    ]
    return [
        ",".join(header),
        *(
            record + rng.choice([""] * 12 + [",", "\r", "\n", " "])
            for record in records
        ),
    ]


def _generate_change(rng: random.Random) -> tuple:
    table = TABLES[rng.choice(FOREIGN_KEYS).parent]
    old_key, likely_existing_key = (
        str(_generate_value(rng, table.key)) for _ in range(2)
    )
    new_key = rng.choice(
        [None, likely_existing_key, *map(str, rng.sample(range(100, 200), 5))]
    )
    return (
        rng.randrange(9),
        rng.choice(["delete", "rekey", "rekey", None]),
        table.name,
        old_key,
        new_key,
    )
