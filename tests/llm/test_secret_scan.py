"""Test the secret scan against a Python regex reference implementation. All credentials and hosts are fake."""

import random
import re

from tests.compare import get_physical_plan
from tests.llm import texts
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, sort_rows
from tiffin.llm.secret_scan import DETECTORS, SCOPE_END, SECRET, find_secrets
from tiffin.sources.scratch import Scratch

ACCESS_ID = "AKIA" + "MADEUP12" * 2
OPAQUE_KEY = "MadeUp/0" * 5
HEX_KEY = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    *(
        ACCESS_ID,
        ACCESS_ID[:15],
        OPAQUE_KEY,
        HEX_KEY,
        HEX_KEY[:31],
        "PassWord",
        "api_key",
        "token",
        "ſecret",
        "user",
    ),
    *(
        "=",
        ": ",
        "'",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[db]\n",
        "😀é",
        "madeup7",
        "madeup78",
        "." * 25,
        "pwd=made!up",
    ),
    *(
        "db://made.up.example/x",
        "host=made.up.example:1",
        "login: nobody",
        "token=secret: madeup78",
        "passwd=abc",
    ),
]


def brute_force_secret_scan(text, reach):
    candidates = [
        (
            match.start(),
            detector_index,
            match.end(),
            d,
            d.strong_from is None or len(match[d.group]) < d.strong_from,
        )
        for detector_index, d in enumerate(DETECTORS)
        for match in re.finditer(d.pattern, text or "", re.ASCII)
    ]

    def get_scope_id(pos):
        return sum(
            d.role == SCOPE_END and start <= pos for start, _, _, d, _ in candidates
        )

    def has_complementary_match(start, end, role):
        return any(
            d.role != SCOPE_END
            and (d.role == SECRET) != (role == SECRET)
            and get_scope_id(other_start) == get_scope_id(start)
            for other_start, _, other_end, d, _ in candidates
            if max(other_start - end, start - other_end) <= reach
        )

    return [
        (d.kind, d.role, start, end, is_weak)
        for start, _, end, d, is_weak in sorted(candidates)
        if d.role != SCOPE_END
        and (not is_weak or has_complementary_match(start, end, d.role))
    ]


def test_matches_brute_force_on_random_and_edge_case_rows(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice([n, n, 5, None]), "".join(rng.choices(TEXT_FRAGMENTS, k=n % 25)))
        for n in range(600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[:50],
        (8, f"{LONG_TEXT} {HEX_KEY}"),
        (9, f"{ACCESS_ID} " * 20_000),
    ]
    scanned_df = find_secrets(
        texts.with_conflicting_columns(create_documents_df(spark, rows)), reach=30
    )
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.secrets)))
        for row in scanned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (*row[:2], brute_force_secret_scan(row[1], 30)) for row in rows
    )
    assert {secret[0] for *_, secrets in actual for secret in secrets} == {
        d.kind for d in DETECTORS
    } - {SCOPE_END}
    texts.assert_other_columns_preserved(scanned_df, "secrets")


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        "😀 password = 'madeup78'": [("assign", 2, 22)],
        "password=abc": [],
        "token=secret: madeup78": [],
        "user=nobody https://made.up.example": [],
        "user=nobody\npassword=abc": [("account", 0, 11), ("assign", 12, 24)],
        "user=nobody\n\npassword=abc": [],
        "user=nobody\n[other]\npassword=abc": [],
        OPAQUE_KEY: [],
        f"{ACCESS_ID}{' ' * 200}{OPAQUE_KEY}": [
            ("access", 0, 20),
            ("opaque", 220, 260),
        ],
        f"{ACCESS_ID}{' ' * 201}{OPAQUE_KEY}": [("access", 0, 20)],
    }
    actual = find_secrets(create_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in actual
    } == cases


def test_plan_has_no_python_udfs_and_only_equi_joins(spark, monkeypatch):
    monkeypatch.setattr(Scratch, "keep", lambda _, df: df)
    plan = get_physical_plan(find_secrets(create_documents_df(spark, [(1, HEX_KEY)])))
    assert "regexp_extract_all" in plan and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan
    )


def test_empty_input(spark):
    assert find_secrets(create_documents_df(spark, [])).isEmpty()
