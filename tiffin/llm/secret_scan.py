"""Detect credentials in text using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are reported
on their own. Weak matches, such as a short password, a user name or a URL, are reported only if a
complementary match is nearby in the same scope. Scopes end at blank lines and ``[section]`` headers.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tiffin.llm.corpus import join_doc_results, doc_key, sanitized_text
from tiffin.sources.scratch import Scratch

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"


class Detector(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are assigned one credential role.

    A match is strong if its capture ``group`` has at least ``strong_from`` characters.
    If ``strong_from`` is None, every match is weak and requires a complementary match.
    """

    kind: str
    role: str
    pattern: str
    strong_from: int | None = None
    group: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        8,
        group=2,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", 16),
    Detector("hex", SECRET, r"[0-9a-f]{32,}", 32),
    Detector(
        "key",
        SECRET,
        rf"""(?i)(?:pwd|pass(?:phrase)?|(?:secret|access|private)_?key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))(?![a-z0-9]{40})[^ ]{40}",
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|account|client_?id|uid){_ASSIGNMENT_PATTERN}[\w.@+-]+",
    ),
    Detector("url", ENDPOINT, r"""(?<![a-z])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w-]+\.[\w.-]+(?::\d+)?",
    ),
    Detector("scope_end", SCOPE_END, r"\n[\x20\t\r]*(?:\n|\[[^\[\]\n]+\])"),
)

_FINDINGS_SCHEMA = (
    "array<struct<kind string, role string, start bigint, end bigint, is_weak boolean>>"
)


def find_secrets(docs: DataFrame, *, reach: int = 200) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``role``, ``start``, ``end`` and ``is_weak``, ordered by start.

    Spans cover the whole match, as zero-based, end-exclusive code point offsets. Spans of different kinds
    may overlap. A weak match is reported only if its scope has a complementary match within ``reach``
    characters: a secret requires an identifier or an endpoint, and either of those requires a secret.

    All rows are returned, and each result depends only on the row's text, regardless of its id.
    Null or empty text produces an empty array.
    """
    matches = _locate_matches(docs)
    confirmed_matches = matches.filter("NOT is_weak").unionByName(
        _filter_paired_weak_matches(matches, reach)
    )
    sorted_matches = sort_array(
        collect_list(struct("start", "detector", "end", "role", "is_weak"))
    )
    kinds = lit([detector.kind for detector in DETECTORS])
    findings = transform(
        sorted_matches,
        lambda x: struct(kinds[x.detector], x.role, x.start, x.end, x.is_weak),
    )
    secrets_by_doc = Scratch(docs.sparkSession).keep(
        confirmed_matches.groupBy("doc").agg(
            findings.cast(_FINDINGS_SCHEMA).alias("secrets")
        )
    )
    return join_doc_results(docs, secrets_by_doc).withColumn(
        "secrets", coalesce("secrets", array().cast(_FINDINGS_SCHEMA))
    )


def _locate_matches(docs: DataFrame) -> DataFrame:
    """Return all matches as ``doc``, ``scope``, ``detector``, ``role``, ``start``, ``end`` and ``is_weak``.

    Spark extracts matches without their offsets, so offsets are computed as a running sum of match and
    gap lengths. Only the lengths are shuffled, not the text.
    """
    text = col("text")
    prefilter_detectors = [
        detector
        for detector in DETECTORS
        if detector.role == SECRET or detector.strong_from
    ]
    matches = (
        docs.filter(
            reduce(
                or_,
                (
                    text.cast("string").rlike(detector.pattern)
                    for detector in prefilter_detectors
                ),
            )
        )
        .select(doc_key(), sanitized_text())
        .select(
            "doc",
            posexplode(array(*(_extract_matches(text, d) for d in DETECTORS))).alias(
                "detector", "matches"
            ),
        )
        .filter("size(matches) > 0")
        .distinct()
        .repartition("doc")
        .select("doc", "detector", posexplode("matches").alias("nth", "match"))
    )
    end = F.sum(col("match.gap") + col("match.length")).over(
        Window.partitionBy("doc", "detector").orderBy("nth")
    )
    role = lit([detector.role for detector in DETECTORS])[col("detector")]
    scope = count_if(col("role") == SCOPE_END).over(
        Window.partitionBy("doc").orderBy("start")
    )
    return (
        matches.withColumns({"end": end, "role": role})
        .selectExpr(
            "doc",
            "detector",
            "role",
            "end - match.length AS start",
            "end",
            "match.is_weak",
        )
        .withColumn("scope", scope)
        .filter(col("role") != SCOPE_END)
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Return an array with each match's ``gap`` from the previous match, ``length`` and ``is_weak`` flag."""
    pattern = lit(detector.pattern)

    def build_match_struct(gap: Column, match: Column) -> Column:
        if detector.strong_from is None:
            is_weak = lit(True)
        else:
            is_weak = (
                length(regexp_extract(match, detector.pattern, detector.group))
                < detector.strong_from
            )
        match_struct = struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            is_weak.alias("is_weak"),
        )
        return when(isnotnull(match), match_struct)

    return array_compact(
        zip_with(
            split(text, pattern),
            regexp_extract_all(text, pattern, 0),
            build_match_struct,
        )
    )


def _filter_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a complementary match within ``reach`` characters.

    The range join runs as an equi-join on bins of width ``reach``, so only nearby matches are compared.
    """
    bin_width = max(reach, 1)

    def explode_bins(margin: int) -> Column:
        return explode(
            expr(
                f"sequence(greatest(start - {margin}, 0) DIV {bin_width}, (end + {margin}) DIV {bin_width})"
            )
        )

    weak_matches = (
        matches.filter("is_weak").withColumn("cell", explode_bins(0)).alias("own")
    )
    candidates = matches.withColumn("cell", explode_bins(reach)).alias("other")
    join_condition = expr(
        f"""own.doc = other.doc AND own.scope = other.scope AND own.cell = other.cell
        AND own.start <= other.end + {reach} AND other.start <= own.end + {reach}
        AND (own.role = '{SECRET}') != (other.role = '{SECRET}')"""
    )
    return (
        weak_matches.join(candidates, join_condition, "left_semi")
        .drop("cell")
        .distinct()
    )
