"""Fragments of DuckDB SQL, from which the ``duckdb_sql`` modules state what each query returns.

Those statements are a second, plain description of the results. The tests compare the two.
"""

from pyspark.sql.types import DecimalType

from tiffin.functions.fields import CLAMP_BOUNDS, MISSING_TOKENS, TRUE_WORDS
from tiffin.schema import FEED_FIELDS, FLAG, INT, TEXT, TIME

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIME_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"


def key(label: str) -> str:
    """A label without case and accents."""
    return f"lower(strip_accents({label}))"


def canonicalize_labels(table: str, *labels: str) -> str:
    """A subquery of a table whose labels are replaced by their smallest spellings."""
    smallest = ", ".join(
        f"min({c}) OVER (PARTITION BY {key(c)}) AS {c}" for c in labels
    )
    return f"(SELECT * REPLACE ({smallest}) FROM {table})"


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """A quotient of numbers with up to four places, rounded half away from zero in integers."""
    top, bottom = (
        f"CAST(({part}) * 10000 AS HUGEINT)" for part in (numerator, denominator)
    )
    units = f"(2 * abs({top}) * {10**places} + abs({bottom})) // nullif(2 * abs({bottom}), 0)"
    return f"CAST(sign({top}) * sign({bottom}) * ({units}) AS DOUBLE) / {10**places}"


def mean(column: str, places: int = 2) -> str:
    """The exactly rounded mean."""
    return ratio(f"sum({column})", f"count({column})", places)


def text(column: str) -> str:
    """A raw feed field trimmed, or null if it is missing."""
    trimmed = f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
    return f"CASE WHEN {column} NOT IN {MISSING_TOKENS} THEN nullif({trimmed}, '') END"


def parse_field(column: str) -> str:
    """A trimmed feed field as a value, or null if it is unreadable."""
    data_type = FEED_FIELDS[column].data_type
    if data_type == TEXT:
        return column
    if data_type == FLAG:
        return f"lower({column}) IN {TRUE_WORDS}"
    if data_type == TIME:
        is_time = (
            f"regexp_full_match({column}, '{_TIME_PATTERN}') AND {column} >= '0001'"
        )
        return f"CASE WHEN {is_time} THEN TRY_CAST({column} AS TIMESTAMP) END"
    beyond = f"CAST(sign(TRY_CAST({column} AS DOUBLE)) * 1e19 AS DECIMAL(38, 18))"
    number = f"coalesce(TRY_CAST({column} AS DECIMAL(38, 18)), {beyond})"
    return (
        f"CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') THEN {number} END"
    )


def parse_double(column: str) -> str:
    """A trimmed feed field as a double, or null if it is no number."""
    return f"CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') THEN TRY_CAST({column} AS DOUBLE) END"


def clamp_number(column: str) -> str:
    """A parsed number moved into its plausible range."""
    return _clamp_sql(column, *CLAMP_BOUNDS.get(column, (None, None)))


def clamp_and_round(column: str) -> str:
    """A parsed number clamped, and truncated or rounded to its type's places."""
    data_type = FEED_FIELDS[column].data_type
    value = clamp_number(column)
    is_decimal = isinstance(data_type, DecimalType)
    return f"round({value}, {data_type.scale})" if is_decimal else f"trunc({value})"


def type_range(column: str) -> tuple[str, str]:
    """The least and greatest value of a number column's type."""
    data_type = FEED_FIELDS[column].data_type
    if isinstance(data_type, DecimalType):
        nines = (
            "9" * (data_type.precision - data_type.scale) + "." + "9" * data_type.scale
        )
        return f"-{nines}", nines
    limit = 2**31 if data_type == INT else 2**63
    return str(-limit), str(limit - 1)


def cast_to_warehouse_type(column: str) -> str:
    """A parsed feed field as its warehouse type."""
    field = FEED_FIELDS[column]
    if field.data_type == TEXT:
        return f"left({column}, {field.max_length})"
    if field.data_type in (FLAG, TIME):
        return column
    return f"CAST({_clamp_sql(clamp_and_round(column), *type_range(column))} AS {field.data_type.simpleString()})"


def _clamp_sql(value: str, low: object, high: object) -> str:
    bounds = [
        (beyond, bound) for beyond, bound in zip("<>", (low, high)) if bound is not None
    ]
    cases = " ".join(
        f"WHEN {value} {beyond} {bound} THEN {bound}" for beyond, bound in bounds
    )
    return f"CASE {cases} ELSE {value} END" if cases else value
