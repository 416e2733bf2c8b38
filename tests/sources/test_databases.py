import datetime
from types import SimpleNamespace

import pytest
from tallymill.sources.catalog import Database
from tallymill.sources.jdbc import SqlDatabase
from tallymill.sources.scratch import unique_name
from tests.support import assert_same_rows

COLUMNS = "login string, name string"


@pytest.fixture
def database(spark):
    return Database.in_scratch(spark, "test")


def test_appends_resolve_columns_by_position_or_name(database, frame):
    database.create("users", COLUMNS)
    database.append("users", frame([("a", "A")], "name string, other string"))
    database.append_records("users", ["name", "login"], [("B", "b")])
    database.append_records("users", ["login"], [("c",)])
    assert_same_rows(database.read("users"), [("a", "A"), ("b", "B"), ("c", None)])


def test_append_does_not_commit_orphaned_task_output(spark, frame, tmp_path):
    database = Database(spark, unique_name("test"), str(tmp_path))
    database.create("users", COLUMNS)
    orphaned_task_dir = tmp_path / "users" / "_temporary" / "0" / "task_1_0001_m_000000"
    frame([("orphan", None)], COLUMNS).write.parquet(str(orphaned_task_dir))
    database.append("users", frame([("a", "A")], COLUMNS))
    assert_same_rows(database.read("users"), [("a", "A")])


def test_rebuild_describe_and_drop_table(database, frame):
    database.rebuild("users", COLUMNS, frame([("a", "A")], COLUMNS))
    database.rebuild("users", "n int", frame([(1,)], "n int"))
    assert_same_rows(database.read("users"), [(1,)])
    assert database.describe() == {"users": [("n", "int")]}
    database.drop("users", "never_made")
    assert database.describe() == {}


def test_new_database_reads_existing_files_at_same_location(spark, database, frame):
    database.rebuild("users", COLUMNS, frame([("a", "A")], COLUMNS))
    new_database = Database(spark, unique_name("test"), database.location)
    new_database.create("users", COLUMNS)
    assert_same_rows(new_database.read("users"), [("a", "A")])


def test_repr_omits_credentials():
    # This is a dummy password for the test.
    assert "sesame" not in repr(
        SqlDatabase("jdbc:postgresql://db/logs", {"password": "sesame"})
    )


def test_drop_deletes_data_even_without_catalog_entry(spark, database, frame):
    for db in (database, Database(spark, unique_name("test"), database.location)):
        database.rebuild("users", COLUMNS, frame([("a", "A")], COLUMNS))
        db.drop("users")
        db.create("users", COLUMNS)
        assert db.read("users").isEmpty()


def test_cluster_requires_explicit_database_url():
    def fake_cluster(**settings):
        conf = {
            f"spark.tallymill.database.{key}": value for key, value in settings.items()
        }
        context = SimpleNamespace(master="local-cluster[2,1,1024]")
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(getAll=conf))

    with pytest.raises(ValueError, match="database.url"):
        SqlDatabase.from_settings(fake_cluster(), "unused")
    db = SqlDatabase.from_settings(
        fake_cluster(url="jdbc:x", user="app", driver="x.X"), "unused"
    )
    assert db == SqlDatabase("jdbc:x", {"user": "app", "driver": "x.X"})
