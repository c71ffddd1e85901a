"""Small test datasets. All orders, names and corrupted values are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tiffin.schema import FEED_COLUMNS, FEED_SCHEMA, KEY_CHANGE_SCHEMA, TABLES

_SCHEMAS = {
    **{name: to_arrow_schema(table.schema) for name, table in TABLES.items()},
    "order_feed": to_arrow_schema(FEED_SCHEMA),
    "key_changes": to_arrow_schema(KEY_CHANGE_SCHEMA),
    "feed_lines": pa.schema(
        {"line_pos": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
}

_DEFAULT_FIELDS = (
    "N0,C1,1,2024-01-01 10:00:00,10.00,Bike,Soup,30,F,Alder,10,Weekly,Yes,Thai,2024-01-01 10:40:00,"
    "2.5,15.00,High,Rainy,Loop,Urban,yes,no,0.8,Y,5,5,Hot,5,4,Good"
)


def make_feed_row(
    src_pos: int, order_id: str | None, batch_no: int = 1, **overrides: str | None
) -> tuple:
    """Build a feed row from default values and the given overrides."""
    values = (
        dict(zip(FEED_COLUMNS, _DEFAULT_FIELDS.split(",")))
        | {"order_id": order_id}
        | overrides
    )
    return (src_pos, batch_no, *values.values())


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to Arrow using the named table's schema. Decimals and timestamps may be given as strings."""
    schema = _SCHEMAS[table_name]
    typed_rows = [
        {
            f.name: _cast_value(value, f.type)
            for f, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def to_frame(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    schemas = {"order_feed": FEED_SCHEMA, "key_changes": KEY_CHANGE_SCHEMA}
    schema = (
        TABLES[table_name].schema if table_name in TABLES else schemas.get(table_name)
    )
    return spark.createDataFrame(to_arrow_table(table_name, rows), schema)


def write_warehouse_export(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a warehouse export and its raw inputs as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_decimal(data_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


_CSV_FILES = {
    "b+c 100%.csv": [
        "",
        'note,order_time,"order_id",customer_id,restaurant_id,food_item,location,food_item,age',
        'x,2024-01-01,K1,C1,1,"Rice, beans",ALDER,second,41',
        'x,2024-01-02,K2,C1,1,"12"" Twist",alder',
        "",
        'x,2024-01-03,K3,C2,2,back\\slash,"NA",,',
        "x,2024-01-04,K4,C2,2,too,many,fields,1,",
        'x,2024-01-05,K5,C2,2,"unclosed',
        'x,2024-01-06,K6,C2,2,stray"quote',
        'x,2024-01-07,K7,C2,2,"text"after',
        "x,2024-01-08,K8,C2,2,line\nx,2024-01-08,K9,C2,2,break",
        "x,2024-01-09,K10,C2,2,ends in a break\r",
        " ",
        ",",
    ],
    "B.csv": [
        "order_id,customer_id,restaurant_id,order_time,route_taken,route_type",
        "K2,C1,7,2024-02-02,,Rural",
    ],
    "é/_header only.csv": ["order_id"],
    "": ["order_id", "K12"],
    "~*[x].gz": ["order_id", "K13"],
    "broken header.csv": ['order_id,"customer_id', "K11,C1"],
    "_ü.csv": [",".join(FEED_COLUMNS), _DEFAULT_FIELDS, ",".join(FEED_COLUMNS)],
}

_CHANGES = [
    ("delete", "wh_orders", "O1", None),
    ("delete", "wh_orders", "O1", "ignored"),
    ("delete", "wh_orders", "GONE", None),
    ("delete", "wh_orders", None, None),
    ("Delete", "wh_orders", "O2", None),
    ("delete", "wh_locations", "1", None),
    ("delete", "wh_locations", "02", None),
    ("delete", "wh_locations", "99", None),
    ("delete", "wh_cuisines", "-5", None),
    ("delete", "wh_routes", "2", None),
    ("delete", "wh_routes", "1.0", None),
    ("delete", "wh_customers", "C2", None),
    ("delete", "wh_customers", "C4", None),
    ("delete", "wh_customers", "NOBODY", None),
    ("delete", "wh_restaurants", "3", None),
    ("delete", "wh_restaurants", "+3", None),
    ("delete", "wh_restaurants", "1", None),
    ("rekey", "wh_orders", "O1", "X1"),
    ("rekey", "wh_orders", "O1", "X1"),
    ("rekey", "wh_orders", "O2", "O1"),
    ("rekey", "wh_orders", "O3", "GONE"),
    ("rekey", "wh_orders", "O4", "X4"),
    ("rekey", "wh_orders", "O4", "X" * 21),
    ("rekey", "wh_orders", "O5", "X5"),
    ("rekey", "wh_orders", "GONE", "X5"),
    ("rekey", "wh_orders", "O6", None),
    ("rekey", "wh_customers", "CUST000001", "X1"),
    ("rekey", "wh_customers", "C2", "C2"),
    ("rekey", "wh_restaurants", "1", "-9223372036854775808"),
    ("rekey", "wh_restaurants", "2", "9223372036854775808"),
    ("rekey", "wh_restaurants", "3", " 30"),
    ("rekey", "wh_locations", "1", "11"),
    ("rekey", "wh_locations", "2", "99"),
    ("rekey", "wh_routes", "1", "-0"),
    ("rekey", "wh_routes", "2", "0"),
    ("rekey", "wh_feedback", "O2", "X2"),
    (None, None, "O2", "X2"),
]

EDGE_CASE_TABLES = {
    "wh_locations": [
        (1, "alder"),
        (2, "Álder"),
        (3, "Birch"),
        (7, "ALDER"),
        (8, "Cedar"),
    ],
    "wh_cuisines": [(-5, "Thai"), (-4, "Crêpe")],
    "wh_routes": [
        (1, "loop", "urban", True, False),
        (2, "Loop", "Rural", False, False),
        (3, "Spur", "URBAN", False, True),
        (4, "Link", "Urban", False, True),
    ],
    "wh_restaurants": [(1,), (2,), (3,)],
    "wh_customers": [
        ("CUST000001", 30, "F", 1, 10, "Weekly", True, -5),
        ("cust000001", None, None, 99, None, None, False, 99),
        ("C2", 45, "M", 2, 3, "Daily", False, None),
        ("C3", 52, "M", None, 2147483647, "Daily", True, -4),
        ("C4", 20, "F", 3, 1, "Rarely", False, -5),
    ],
    "wh_orders": [
        ("O1", "CUST000001", 1, "2023-01-31 23:59:59", "10.00", "bike"),
        ("O2", "CUST000001", 1, "2023-03-12 01:30:00", "20.01", "Bike"),
        ("O3", "CUST000001", 2, "2023-03-12 02:30:00", "0.00", "Ve\u0301lo"),
        ("O4", "CUST000001", 2, "2023-03-12 02:30:00", "99999999.99", "Vélo"),
        ("O5", "C2", 9, "2023-04-01 00:00:00", "-3.50", "velo"),
        ("O6", "C2", 1, "2023-11-05 00:30:00.000001", "7.25", "Bike "),
        ("O7", "NOBODY", 1, "2023-11-05 01:30:00", "5.00", "unknown"),
        ("o1", "C3", 2, "2023-12-31 23:00:00", "1.00", "BIKE"),
    ],
    "wh_order_items": [
        (1, "O1", "soup"),
        (2, "O1", "Soup"),
        (5, "O1", "Crêpe"),
        (4, "O1", "crepe"),
        (6, "O2", "Soup "),
        (7, "O2", "Fried\u00a0rice"),
        (8, "O2", "Fried rice"),
        (9, "O2", "Fried rice"),
        (90, "GONE", "SOUP"),
    ],
    "wh_deliveries": [
        (
            "O1",
            "2023-02-01 01:59:59",
            "1.00",
            "15.00",
            "high",
            "Rainy",
            1,
            "0.8000",
            True,
        ),
        (
            "O2",
            "2023-03-12 03:30:01",
            "2.01",
            "-15.01",
            "High",
            "rainy",
            2,
            "0.6000",
            None,
        ),
        ("O3", "2023-03-12 02:30:00", None, "-0.01", None, None, 99, "0.6001", False),
        ("O4", "2023-03-12 02:29:59", "0.00", None, "Low", "Sleet", 3, None, False),
        ("O5", None, "3.00", "15.00", None, "Sunny", None, "0.7999", True),
        (
            "O6",
            "2023-11-05 02:30:00.000001",
            "4.00",
            "14.99",
            "",
            "Sunny",
            1,
            "1.0000",
            True,
        ),
        (
            "O7",
            "2023-11-08 00:00:00",
            "5.00",
            "999999.99",
            "Low",
            "HAIL",
            1,
            "0.0000",
            True,
        ),
        (
            "GONE",
            "2023-01-01 00:00:00",
            "6.00",
            "50.00",
            "HIGH",
            "RAINY",
            4,
            "0.5000",
            True,
        ),
    ],
    "wh_feedback": [
        ("O1", 5, 4, "hot", 5, 4, "Good"),
        ("O2", 4, -1, "Hot", 5, 4, "good"),
        ("O3", None, None, "HOT", None, None, None),
        ("O5", 7, 2, None, 1, 1, "Poor"),
        ("O7", 1, None, "Tiède", 2, 2, "Poor"),
        *(
            (f"GONE{number or ''}", 3, number % 4, "cold", 3, 3, "Fair")
            for number in range(11)
        ),
        ("LOST", 3, 2, "Cold", None, 3, "Fair"),
    ],
    "order_feed": [
        make_feed_row(
            -7, "N1", order_time="2024-02-30", location="Only on a dropped row"
        ),
        make_feed_row(
            3,
            "\u3000N1\t",
            customer_id="N",
            age=None,
            location="élm",
            route_taken="ramp",
            route_type="n/a",
        ),
        make_feed_row(
            4,
            "N1",
            batch_no=5,
            customer_id="LATE",
            restaurant_id="77",
            food_item="Cake",
            location="Fir",
        ),
        make_feed_row(5, "N1", customer_id="N", delivery_method="BIKE"),
        make_feed_row(
            6,
            "n1",
            customer_id="N",
            age="60",
            location="Elm",
            route_taken="RAMP",
            route_type="Rural",
        ),
        make_feed_row(
            7, "O1", food_item="SÓUP", order_value="10.004", preferred_cuisine="crepe"
        ),
        make_feed_row(
            8,
            "o1",
            batch_no=5,
            food_item=" NA ",
            delivery_delay="-999999.995",
            age="-0.5",
        ),
        make_feed_row(
            9,
            "GONE",
            batch_no=2,
            customer_id="C4",
            restaurant_id="+12.9",
            order_value="1e9",
        ),
        make_feed_row(
            10, None, batch_no=9, customer_id="null", restaurant_id="1d", order_time=" "
        ),
        make_feed_row(
            11,
            "L" * 20 + "1",
            customer_id="Ü" * 21,
            restaurant_id="9223372036854775806",
            age="120.5",
        ),
        make_feed_row(
            12,
            "L" * 20 + "2",
            batch_no=2,
            delivery_distance="999999.995",
            order_history="2147483648",
        ),
        make_feed_row(
            13,
            "N2",
            **{column: None for column in FEED_COLUMNS[4:]},
            customer_id="BLANK",
        ),
        make_feed_row(
            14,
            "N3",
            customer_id="Z",
            preferred_cuisine="Greek",
            route_efficiency="1.00004",
            location="ÁLDER",
        ),
        make_feed_row(
            2**62,
            "N4",
            batch_no=2,
            restaurant_id="-1e30",
            food_item="🌶" * 151,
            loyalty_program="1.0",
        ),
    ],
    "feed_lines": [
        (1000 * line_no - file_no, name, text)
        for file_no, (name, lines) in enumerate(_CSV_FILES.items())
        for line_no, text in enumerate(lines)
    ],
    "key_changes": [(index // 2, *change) for index, change in enumerate(_CHANGES)],
}
