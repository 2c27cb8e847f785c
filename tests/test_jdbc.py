"""The staged load's all-or-nothing control flow, against an in-memory stand-in for a database.

No database is started: the connection and Spark's JDBC writer are replaced by
made-up fakes that keep row counts and support commit and rollback.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from encore.sources import jdbc


class FakeDb:
    def __init__(self, staging=0, target=0, fail_move=False):
        self.tables = {"staging": staging, "target": target}
        self.fail_move = fail_move
        self.saved = None
        self.closed = False

    # connection side
    def createStatement(self):
        return FakeStatement(self)

    def setAutoCommit(self, on):
        self.saved = None if on else dict(self.tables)

    def commit(self):
        self.saved = dict(self.tables)

    def rollback(self):
        if self.saved is not None:
            self.tables = dict(self.saved)

    def close(self):
        self.closed = True


class FakeResult:
    def __init__(self, n):
        self.n = n

    def next(self):
        return True

    def getLong(self, _):
        return self.n


class FakeStatement:
    def __init__(self, db):
        self.db = db

    def executeQuery(self, sql):
        return FakeResult(self.db.tables[sql.split()[-1]])

    def executeUpdate(self, sql):
        if sql.startswith("INSERT"):
            if self.db.fail_move:
                raise RuntimeError("constraint violated")
            moved = self.db.tables["staging"]
            self.db.tables["target"] += moved
            return moved
        if sql.startswith("DELETE"):
            n = self.db.tables["staging"]
            self.db.tables["staging"] = 0
            return n
        raise AssertionError(sql)

    def close(self):
        pass


@pytest.fixture
def fake(monkeypatch):
    def install(db):
        monkeypatch.setattr(jdbc, "_connection", lambda spark, url, props: db)

        def write_jdbc(writer, url, table, mode=None, properties=None):
            db.tables[table] += writer._df.count()

        monkeypatch.setattr(DataFrameWriter, "jdbc", write_jdbc)
        return db

    return install


def test_rows_move_in_one_transaction_and_staging_ends_empty(spark, fake):
    db = fake(FakeDb(target=5))
    df = spark.range(7)
    assert jdbc.export_staged(df, "jdbc:fake", "target", "staging", {}) == 7
    assert db.tables == {"staging": 0, "target": 12} and db.closed


def test_non_empty_staging_is_refused_and_left_alone(spark, fake):
    db = fake(FakeDb(staging=3, target=5))
    with pytest.raises(RuntimeError, match="not empty"):
        jdbc.export_staged(spark.range(7), "jdbc:fake", "target", "staging", {})
    assert db.tables == {"staging": 3, "target": 5}


def test_failed_move_leaves_target_unchanged_and_staging_empty(spark, fake):
    db = fake(FakeDb(target=5, fail_move=True))
    with pytest.raises(RuntimeError, match="constraint"):
        jdbc.export_staged(spark.range(7), "jdbc:fake", "target", "staging", {})
    assert db.tables == {"staging": 0, "target": 5}


def test_only_plain_names_reach_the_sql():
    with pytest.raises(ValueError):
        jdbc._checked("users; DROP TABLE users")
    assert jdbc._checked("serving.users") == "serving.users"
