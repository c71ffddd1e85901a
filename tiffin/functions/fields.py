"""Spark SQL expressions that parse and validate raw feed fields.

A field is *missing* if it is null, blank or a missing-value token, and *malformed* if it cannot be
parsed as the expected number or timestamp. Surrounding whitespace is ignored, except that tokens
must match exactly: " NA " is parsed as the string NA.

Each function takes the name of a feed column and returns SQL that applies that column's rules. The
SQL reads the column itself, or the expression ``text`` if the field has another name. It is a string
rather than a ``Column`` so that a projection of all 31 fields reaches the JVM in one call.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql.types import DecimalType, NumericType

from tiffin.operators.rows import sql_literal
from tiffin.schema import FEED_FIELDS, FLAG, INT, TEXT, TIME

# Missing-value tokens written by spreadsheet and DataFrame exports. Matched exactly.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Values parsed as boolean true (case-insensitive).
TRUE_WORDS = ("yes", "true", "1", "y", "t")

# Plausible (min, max) range of each clamped column.
CLAMP_BOUNDS = {
    "age": (0, 120),
    "order_value": (0, None),
    "delivery_distance": (0, None),
    "route_efficiency": (0, 1),
}

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_WHITESPACE_SQL = "'" + "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE) + "'"

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+{_PADDING_PATTERN}\z"
_TIME_PATTERN = rf"\A{_PADDING_PATTERN}(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?{_PADDING_PATTERN}\z"
_TRUE_PATTERN = rf"\A{_PADDING_PATTERN}(?i:{'|'.join(TRUE_WORDS)}){_PADDING_PATTERN}\z"

# A magnitude that overflows every warehouse type.
_OVERFLOW_BOUND = 10**19


def is_number(column: str) -> bool:
    """Return whether a feed column maps to an integer or decimal type."""
    return isinstance(FEED_FIELDS[column].data_type, NumericType)


def null_if_missing(text: str) -> str:
    """Replace empty strings and missing-value tokens with null."""
    return f"IF({text} IN ('', {_MISSING_TOKENS_SQL}), NULL, {text})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace from a field."""
    return f"btrim({text}, {_WHITESPACE_SQL})"


def read_text(text: str, max_length: int | str | None = None) -> str:
    """Trim a field and truncate it to ``max_length``, if given. Missing values become null."""
    # Trimming is the most expensive step, and few values need it.
    is_clean = f"{_starts_with_visible_ascii(text)} AND {_starts_with_visible_ascii(f'substring({text}, -1)')}"
    cleaned = trim_whitespace(text)
    if max_length is not None:
        is_clean += f" AND octet_length({text}) <= {max_length}"
        cleaned = f"substring({cleaned}, 1, {max_length})"
    return f"IF({is_clean}, {null_if_missing(text)}, nullif({cleaned}, ''))"


def is_present(text: str) -> str:
    """Check that a field has a value. Evaluates to false or null if it is missing."""
    has_text = f"{_starts_with_visible_ascii(text)} OR trim(LEADING {_WHITESPACE_SQL} FROM {text}) <> ''"
    return f"({text} NOT IN ({_MISSING_TOKENS_SQL}) AND ({has_text}))"


def is_parsed(column: str, text: str | None = None) -> str:
    """Check that a field can be parsed. Evaluates to false or null if it is missing or malformed."""
    text = text or column
    if is_number(column):
        return f"({text} RLIKE r'{_NUMBER_PATTERN}')"
    if FEED_FIELDS[column].data_type == TIME:
        return f"({_parse_timestamp(text)} IS NOT NULL)"
    return is_present(text)


def read_value(column: str, text: str | None = None) -> str:
    """Parse a field as its warehouse type. Missing or malformed values become null (false for flags).

    Integers are truncated toward zero and decimals are rounded half away from zero, exactly for any
    number of digits. Out-of-range numbers are clamped to the column's bounds or its type's range,
    and strings are truncated to their maximum length.
    """
    field, text = FEED_FIELDS[column], text or column
    if field.data_type == TEXT:
        return read_text(text, field.max_length)
    if field.data_type == FLAG:
        return f"coalesce({text} RLIKE r'{_TRUE_PATTERN}', false)"
    if field.data_type == TIME:
        return _parse_timestamp(text)
    return _parse_number(column, text)


def normalize_timestamp(column: str, formats: Sequence[str]) -> str:
    """Convert timestamps matching any of the Spark patterns to the standard format; keep other values."""
    # Parse as UTC so that no timestamp falls into a DST gap of the session time zone.
    attempts = (
        f"try_to_timestamp({trim_whitespace(column)} || ' Z', {sql_literal(f'{pattern} X')})"
        for pattern in formats
    )
    # Add half a second so that truncating the fraction rounds to the nearest second.
    micros = f"(unix_micros(coalesce({', '.join(attempts)})) + 500000)"
    timestamp = f"TIMESTAMP_NTZ '1970-01-01' + {micros} * INTERVAL '0.000001' SECOND"
    return f"IF({is_parsed(column)}, {column}, coalesce(left(string({timestamp}), 19), {column}))"


def nearest_double(column: str) -> str:
    """Parse a number as a double, ignoring clamp bounds and type limits; null if missing or malformed."""
    return f"IF({is_parsed(column)}, {_cast_padded(column, 'DOUBLE')}, NULL)"


def clamped(column: str) -> str:
    """Clamp a parsed numeric column to its plausible range, preserving nulls."""
    limits = [
        (op, bound)
        for op, bound in zip("<>", _get_clamp_bounds(column))
        if bound is not None
    ]
    cases = " ".join(f"WHEN {column} {op} {bound} THEN {bound}" for op, bound in limits)
    return f"CASE {cases} ELSE {column} END" if limits else column


def is_raised(column: str, text: str | None = None) -> str:
    """Check whether a well-formed number is below its lower clamp bound, which is always zero."""
    text = text or column
    if column not in CLAMP_BOUNDS:
        return "false"
    return (
        rf"(contains({text}, '-') AND {text} RLIKE r'\A{_PADDING_PATTERN}-[0.]*[1-9]')"
    )


def is_lowered(column: str, text: str | None = None) -> str:
    """Check whether a well-formed number exceeds its upper clamp bound, even by less than double precision."""
    text = text or column
    high = _get_clamp_bounds(column)[1]
    if high is None:
        return "false"
    as_double = _cast_padded(text, "DOUBLE")
    extra_digits_pattern = rf"\A{_PADDING_PATTERN}[+0]*{str(high).rstrip('0')}0*[1-9]"
    has_extra_digits = f"replace({text}, '.', '') RLIKE r'{extra_digits_pattern}'"
    return f"({as_double} >= {high} AND ({as_double} > {high} OR {has_extra_digits}))"


def may_exceed_type(column: str, text: str | None = None) -> str:
    """Build a cheap pre-check for :func:`exceeds_type` that has no false negatives."""
    text = text or column
    if not is_number(column):
        return f"octet_length({text}) > {FEED_FIELDS[column].max_length}"
    if None not in _get_clamp_bounds(column):
        return "false"
    has_exponent = f"contains({text}, 'e') OR contains({text}, 'E')"
    return f"(octet_length({text}) >= {_max_integer_digits(column)} OR {has_exponent})"


def exceeds_type(column: str, text: str | None = None) -> str:
    """Check whether a string is too long, or a number overflows its type once clamped and reduced to scale."""
    text = text or column
    if is_number(column):
        limits = zip("<>", _type_range(column), _get_clamp_bounds(column))
        conditions = [
            f"number {op} {bound}BD" for op, bound, clamp in limits if clamp is None
        ]
        is_out_of_range = _eval_on_exact_number(
            column, text, " OR ".join(conditions) or "false"
        )
        overflows = f"IF({is_parsed(column, text)}, {is_out_of_range}, false)"
    else:
        overflows = (
            f"length({trim_whitespace(text)}) > {FEED_FIELDS[column].max_length}"
        )
    return f"IF({may_exceed_type(column, text)}, {overflows}, false)"


def _parse_timestamp(text: str) -> str:
    return f"IF({text} RLIKE r'{_TIME_PATTERN}', {_cast_padded(text, 'TIMESTAMP_NTZ')}, NULL)"


def _parse_number(column: str, text: str) -> str:
    data_type = FEED_FIELDS[column].data_type
    sql_type = data_type.simpleString()
    low, high = (
        f"CAST('{bound if clamp is None else clamp}' AS {sql_type})"
        for bound, clamp in zip(_type_range(column), _get_clamp_bounds(column))
    )
    # Fast path: most numbers are short and in plain notation, and Spark's cast parses those exactly.
    fraction_pattern = r"(?:\.\d{1,9}+)?+" if isinstance(data_type, DecimalType) else ""
    is_plain = rf"{text} RLIKE r'\A-?+\d{{1,{_max_integer_digits(column) - 1}}}+{fraction_pattern}\z'"
    fast_path = f"try_cast({text} AS {sql_type})"
    if column in CLAMP_BOUNDS:
        fast_path = f"least(greatest({fast_path}, {low}), {high})"
    slow_path = _eval_on_exact_number(
        column, text, f"CAST(least(greatest(number, {low}), {high}) AS {sql_type})"
    )
    return f"CASE WHEN {is_plain} THEN {fast_path} WHEN {is_parsed(column, text)} THEN {slow_path} END"


def _eval_on_exact_number(column: str, text: str, result_sql: str) -> str:
    """Evaluate ``result_sql`` with ``number`` bound to a well-formed field, parsed exactly at its type's scale.

    A double approximation keeps extreme exponents out of the exact arithmetic: tiny values become 0,
    and huge values are capped just outside the range of every type.
    """
    data_type = FEED_FIELDS[column].data_type
    if isinstance(data_type, DecimalType):
        exact = (
            f"try_cast(digits AS DECIMAL({20 + data_type.scale}, {data_type.scale}))"
        )
    else:
        # A cast would round, so truncate the fractional digits in the string instead.
        mantissa = "substring_index(digits, 'E', 1)"
        exponent = "try_cast(split_part(digits || 'E0', 'E', 2) AS INT)"
        point_pos = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
        exact = f"try_cast(rpad(replace({mantissa}, '.', ''), {point_pos}, '0') || '.0' AS DECIMAL(20))"
    number = f"""CASE WHEN abs(double(digits)) < 1e-9 THEN 0
        WHEN double(digits) > {_OVERFLOW_BOUND} THEN {_OVERFLOW_BOUND}
        WHEN double(digits) < -{_OVERFLOW_BOUND} THEN -{_OVERFLOW_BOUND}
        ELSE {exact} END"""
    # The lambdas bind intermediate values. They also make Spark compile the projection as many
    # small methods; whole-stage codegen would emit one method too large for the JVM to compile.
    numbers = f"transform(array(upper({trim_whitespace(text)})), digits -> {number})"
    return f"transform({numbers}, number -> {result_sql})[0]"


def _cast_padded(text: str, sql_type: str) -> str:
    """Cast a padded string. Casts ignore ASCII whitespace, so only non-ASCII strings need trimming."""
    return f"try_cast(IF(length({text}) = octet_length({text}), {text}, {trim_whitespace(text)}) AS {sql_type})"


def _starts_with_visible_ascii(text: str) -> str:
    return f"({text} >= '!' AND {text} <= '~')"


def _get_clamp_bounds(column: str) -> tuple[int | None, int | None]:
    return CLAMP_BOUNDS.get(column, (None, None))


def _type_range(column: str) -> tuple[Decimal | int, Decimal | int]:
    data_type = FEED_FIELDS[column].data_type
    if isinstance(data_type, DecimalType):
        max_value = Decimal(10**data_type.precision - 1).scaleb(-data_type.scale)
        return -max_value, max_value
    bits = 31 if data_type == INT else 63
    return -(2**bits), 2**bits - 1


def _max_integer_digits(column: str) -> int:
    return len(str(int(_type_range(column)[1])))
