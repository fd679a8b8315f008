"""Stores that are refreshed by key, on made-up rows."""

from __future__ import annotations

import pytest

from blotter.sources import versions
from tests.conftest import canonical

DDL = "id long, name string, size double"
OLD = [(1, "a", 1.0), (1, "b", None), (2, "c", 2.0), (2, "c", 2.0), (3, None, None), (4, "d", 4.0), (5, "e", 5.0), (None, "n", 1.0)]
NEW = [(1, "b", None), (1, "a", 1.0), (1, "a", 1.0), (3, None, 0.0), (4, "d", 4.0), (4, "d", 5.0), (6, "f", None), (None, "n", 1.0)]
AFTER = [*{r for r in OLD if r[0] in (2, 5)}, *set(NEW)]


@pytest.fixture()
def path(spark, scratch):
    versions.create_store(spark.createDataFrame(OLD, DDL), f"{scratch}/store")
    return f"{scratch}/store"


def test_rows_are_replaced_by_key(spark, path):
    delivery = spark.createDataFrame(NEW, DDL).selectExpr("size", "'x' as more", "name", "id")
    changes = {r.id: (r.row_count, r.change) for r in versions.refresh_store(spark, path, delivery, "id").collect()}
    assert changes == {
        1: (2, "unchanged"), 2: (1, "kept"), 3: (1, "changed"), 4: (2, "changed"), 5: (1, "kept"), 6: (1, "added"), None: (1, "unchanged")
    }
    assert canonical(versions.read_store(spark, path).collect()) == canonical(AFTER)


def test_a_repeated_delivery_changes_nothing(spark, path):
    delivery = spark.createDataFrame(NEW, DDL)
    versions.refresh_store(spark, path, delivery, "id")
    before = versions.read_store(spark, path).inputFiles()
    assert {r.change for r in versions.refresh_store(spark, path, delivery, "id").collect()} == {"kept", "unchanged"}
    assert versions.read_store(spark, path).inputFiles() == before
    assert {r.change for r in versions.refresh_store(spark, path, delivery.limit(0), "id").collect()} == {"kept"}


def test_a_failed_refresh_leaves_the_old_rows(spark, path, monkeypatch):
    delivery = spark.createDataFrame(NEW, DDL)
    with pytest.raises(Exception, match="broken"):
        versions.refresh_store(spark, path, delivery.selectExpr("if(id = 4, raise_error('broken'), id) as id", "name", "size"), "id")
    with monkeypatch.context() as patched:
        # The rows are written, but the run ends before they are named in the log.
        patched.setattr(versions, "_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.refresh_store(spark, path, delivery, "id")
    assert canonical(versions.read_store(spark, path).collect()) == canonical(set(OLD))
    versions.refresh_store(spark, path, delivery, "id")
    assert canonical(versions.read_store(spark, path).collect()) == canonical(AFTER)
