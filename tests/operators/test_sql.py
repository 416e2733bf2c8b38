from tallymill.operators.sql import run_query
from tests.support import collect_rows


def test_query_supports_joins_ordering_and_ctes(spark, frame):
    tables = {
        "a": frame([(1,), (2,), (3,)], "n int"),
        "b c": frame([(2,), (3,)], "n int"),
    }
    query = """
        WITH shared AS (SELECT * FROM a JOIN `b c` USING (n))
        SELECT n, '{x}' || :text FROM shared ORDER BY n DESC;
    """
    assert collect_rows(run_query(spark, query, tables, {"text": "'"})) == [
        (3, "{x}'"),
        (2, "{x}'"),
    ]


def test_input_tables_shadow_temp_views_without_replacing_them(spark, frame):
    frame([("session",)], "origin string").createOrReplaceTempView("taken")
    tables = {"taken": frame([("given",)], "origin string")}
    assert collect_rows(run_query(spark, "SELECT * FROM taken -- note", tables)) == [
        ("given",)
    ]
    assert collect_rows(spark.table("taken")) == [("session",)]
