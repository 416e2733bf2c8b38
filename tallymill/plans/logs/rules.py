"""Default activity rules, used when no rule table is provided."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.records import from_records
from tallymill.sources.tables import ACTIVITY_RULES_SCHEMA

# Login extraction rules for a standard notebook hub's messages, as
# (event codes, separator, piece index, removals, label). A None separator splits on whitespace.
# Labels must match existing warehouse data, including the "sever" typo and one trailing space.
DEFAULT_RULES = (
    ((43, 44), None, -1, (), "logged out"),
    ((61, 85, 111), None, 3, (), "spawning sever with advanced configuration option"),
    ((148,), None, -1, (), "user is running"),
    ((167,), None, 1, (), "server is already active"),
    ((238,), None, -1, (), "adding role for user"),
    ((257, 333), None, 2, (), "adding user to proxy"),
    ((281, 359), None, 2, (), "removing user from proxy"),
    ((361,), None, 1, (), "user requested new auth token"),
    ((380,), None, 3, (), "previous spawn failed"),
    ((394, 402), None, 0, (), "pending spawn"),
    ((567,), "/", 4, (), "stream closed while handling "),
    ((626,), None, 1, (), "server is already started"),
    ((651,), "-", 2, (), "creating oauth client for user"),
    ((664, 749), None, 1, (), "server is ready"),
    ((681,), None, 0, ("'s",), "server failed to start"),
    ((689,), None, 3, ("'s",), "unhandled error starting with timeout"),
    ((738,), None, 0, (",", "'s"), "server never showed up and giving up"),
    ((757, 810), None, -1, (), "logged in"),
    ((904, 963), None, 1, (), "server took time to start"),
    ((1067, 2022), None, 1, (), "user server stopped with exit code 1"),
    ((1110, 1170), None, 1, (), "server took time to stop"),
    ((1143, 1203), None, 1, (":",), "server is slow to stop"),
    ((1344, 1409), "/", 3, (), "failing suspected api request to not-running server"),
    ((1415,), None, -1, (), "admin requesting spawn on behalf"),
    ((1437,), None, 1, (), "user requested server which user do not own"),
    ((1840,), None, 4, ("jupyter-", ","), "attempting to create pod with timeout"),
    ((1857,), None, 3, ("jupyter-", ","), "found existing pod and attempting to kill"),
    (
        (1861,),
        None,
        2,
        ("jupyter-", ","),
        "killed pod and will try starting singleuser pod again",
    ),
    (
        (1875, 2469, 2509),
        None,
        4,
        ("claim-", "jupyter-", ","),
        "attempt to create pvc with timeout",
    ),
    ((1887, 2525), None, 1, ("claim-",), "pvc already exists"),
    ((1961, 2044), None, 1, ("jupyter-",), "restarting pod reflector"),
    ((1997, 2780), "-", -1, (), "deleting pod"),
    (
        (2069,),
        None,
        0,
        (",",),
        "user does not appear to be running and shutting it down",
    ),
    ((2077, 2504), None, 0, (), "still running"),
    ((2085,), None, 0, (), "server appears to have stopped while the hub was down"),
    ((2170,), "-", -1, (), "deleting oauth client"),
)

# Existing warehouses never recorded these codes, so they are excluded unless a job opts in.
SHADOWED_CODES = (43, 44, 61, 85, 111, 148, 167)


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build a rule table from :data:`DEFAULT_RULES`, with one row per event code."""
    records = [
        (
            str(code),
            separator,
            piece_index,
            list(removals),
            label,
            code in SHADOWED_CODES,
        )
        for codes, separator, piece_index, removals, label in DEFAULT_RULES
        for code in codes
    ]
    return from_records(spark, records, ACTIVITY_RULES_SCHEMA)
