"""Tests for a warehouse's persistent catalog names and the visibility of its loads to reader sessions."""

import subprocess
import sys

import pytest

import tiffin
from tests.compare import assert_matches_sql
from tests.samples import write_warehouse_export
from tiffin.analytics.catalog import DEFAULT_CATALOG
from tiffin.plans import duckdb_sql, rehearsals


def test_reader_sees_expected_row_counts_before_and_after_load(spark, folder):
    assert_matches_sql(
        rehearsals.rehearse_load_with_reader(spark, folder),
        folder,
        duckdb_sql.SIZES_AROUND_LOAD,
    )
