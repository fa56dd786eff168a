"""Every query with reference SQL, on a hand-built school of awkward rows and on empty tables."""

from __future__ import annotations

import tempfile

import pytest

from tests.edge_fixture import edge_rows, write_tables
from tests.oracle import assert_same_bag
from tests.test_reference_sql import CASES


@pytest.fixture(scope="module")
def edge_dir():
    return write_tables(tempfile.mkdtemp(prefix="retrospect-edge-"), edge_rows())


@pytest.fixture(scope="module")
def empty_dir():
    return write_tables(tempfile.mkdtemp(prefix="retrospect-empty-"), {})


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_edge_rows_match_reference_sql(spark, edge_dir, name, query, sql):
    assert_same_bag(query(spark, edge_dir), edge_dir, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_empty_tables_match_reference_sql(spark, empty_dir, name, query, sql):
    assert_same_bag(query(spark, empty_dir), empty_dir, sql)
