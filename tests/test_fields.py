"""Tests for feed field parsing against a slow but exact Python reference. The corrupted values are synthetic."""

import random
import re
from datetime import datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest

from tests.compare import collect_rows
from tiffin.functions import fields

# Per column: decimal scale, rounding mode, and the minimum and maximum values of its type.
NUMBER_TYPES = {
    "restaurant_id": (0, ROUND_DOWN, -(2**63), 2**63 - 1),
    "order_history": (0, ROUND_DOWN, -(2**31), 2**31 - 1),
    "age": (0, ROUND_DOWN, -(2**31), 2**31 - 1),
    "order_value": (2, ROUND_HALF_UP, Decimal("-99999999.99"), Decimal("99999999.99")),
    "delivery_delay": (2, ROUND_HALF_UP, Decimal("-999999.99"), Decimal("999999.99")),
    "route_efficiency": (4, ROUND_HALF_UP, Decimal("-9999.9999"), Decimal("9999.9999")),
}

EDGE_NUMBERS = [
    *"+3 .99 -.5 17. 2.5e1 2.E+1 25.9 1.005 -1.005 0.00005 -0 -0.0 00012 120 120.0 1.2e2 1 10e-1".split(),
    *"inf -Infinity NaN 1d 4f 0x1F 12,50 1.2.3 . - e5 1e 1e+ --1 1_000 ١٢ １２ $9.80".split(),
    *"999999.994 999999.995 -999999.995 99999.999999999 2147483647.9 2147483648 -2147483648.9".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808.5 9007199254740993.0".split(),
    *"9.223372036854775806e18 1e19 1e400 -1e400 1e-400 -1e-400 0e999999 1e-999999 1e999999".split(),
    "2." + "9" * 60,
    "0.2" + "9" * 60 + "e1",
    "0.004" + "9" * 60,
    "1." + "0" * 50 + "1",
    "120." + "0" * 50 + "1",
    "119." + "9" * 50,
    "0." + "0" * 400 + "123e403",
    "7" + "0" * 400 + "e-400",
    "5e+" + "0" * 30 + "1",
    "\u00a0 42\r\n",
    "\u3000-7.5 ",
    "4 2",
    "42\x00",
    "\x1f42",
    "",
    None,
]


def evaluate(spark, column, values, *expressions):
    df = spark.createDataFrame(pa.table({column: pa.array(values, pa.string())}))
    return collect_rows(df.coalesce(1).selectExpr(*expressions))


def random_numbers(count):
    rng = random.Random(7)

    def random_digits():
        return "".join(
            rng.choices("0014599", k=rng.choice([0, 1, 2, 3, 6, 10, 19, 25]))
        )

    return [
        rng.choice(["", "", "-", "+", " "])
        + random_digits()
        + rng.choice(["", "." + random_digits()])
        + rng.choice(["", "", f"e{rng.randint(-25, 25)}"])
        for _ in range(count)
    ]


def parse_exact_number(column, text):
    """Return the parsed value and whether it was clamped up, was clamped down or overflowed its type."""
    text = (text or "").strip(fields.WHITE_SPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None, False, False, False
    scale, rounding, type_min, type_max = NUMBER_TYPES[column]
    low, high = fields.CLAMP_BOUNDS.get(column, (None, None))
    value = Decimal(text)
    below_min = low is not None and value < low
    above_max = high is not None and value > high
    clamped = Decimal(
        low if below_min else high if above_max else max(min(value, 10**30), -(10**30))
    )
    with localcontext(prec=50):
        rounded = clamped.quantize(Decimal(1).scaleb(-scale), rounding)
    return (
        max(min(rounded, type_max), type_min),
        below_min,
        above_max,
        not type_min <= rounded <= type_max,
    )


@pytest.mark.parametrize("column", NUMBER_TYPES)
def test_numeric_parsing_matches_exact_reference(spark, column):
    raw_values = EDGE_NUMBERS + random_numbers(3000)
    check_exprs = [
        f"IF({fields.is_parsed(column)}, {check(column)}, false)"
        for check in (fields.is_raised, fields.is_lowered, fields.exceeds_type)
    ]
    results = evaluate(
        spark, column, raw_values, fields.read_value(column), *check_exprs
    )
    for text, result in zip(raw_values, results, strict=True):
        assert result == parse_exact_number(column, text), text


def test_timestamps_require_valid_date_and_supported_format(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "\u00a02024-03-10T02:30:59\n": datetime(2024, 3, 10, 2, 30, 59),
        "\t\v\f 1582-10-10 00:00\r\n": datetime(1582, 10, 10),
        "0001-01-01 ": datetime(1, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_cases = [
        *"2023-02-29 2024-13-01 0000-01-01 2024-1-1 2024 20240101 19:05 now epoch".split(),
        *(
            f"2024-01-01{suffix}"
            for suffix in ("T", " 10", " 24:00", " 10:60", " 23:59:60", "t10:00")
        ),
        *(f"2024-01-01 10:00:00{suffix}" for suffix in (".5", "Z", "+01:00")),
        None,
    ]
    results = evaluate(
        spark,
        "order_time",
        [*valid_cases, *invalid_cases],
        fields.read_value("order_time"),
    )
    assert [timestamp for (timestamp,) in results] == [*valid_cases.values()] + [
        None
    ] * len(invalid_cases)


def test_flags_are_true_only_for_truthy_tokens(spark):
    truthy = ["yes", "TRUE", "1", " Y\u3000", "t\n"]
    falsy = ["no", "1.0", "yes!", "on", "", "N/A", None]
    flags = evaluate(
        spark, "small_route", truthy + falsy, fields.read_value("small_route")
    )
    assert flags == [(True,)] * len(truthy) + [(False,)] * len(falsy)


def test_text_is_trimmed_then_truncated_by_code_points(spark):
    cases = {
        "Male": "Male",
        f"{fields.WHITE_SPACE}é a{fields.WHITE_SPACE}": "é a",
        "a\u0085": "a",
        "~x": "~x",
        "\u200bx": "\u200bx",
        "🌶" * 21: "🌶" * 20,
        " " + "x" * 19 + " y": "x" * 19 + " ",
        " NA": "NA",
        "na": "na",
        **dict.fromkeys([*fields.MISSING_TOKENS, fields.WHITE_SPACE, "", None]),
    }
    results = evaluate(spark, "gender", list(cases), fields.read_value("gender"))
    assert [text for (text,) in results] == list(cases.values())
