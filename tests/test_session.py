import threading
import time

import pytest

from tallymill.session import run_concurrently, default_setting


def test_actions_run_concurrently_and_return_results_in_order(spark):
    both_started = threading.Barrier(2, timeout=30)

    def action(result):
        both_started.wait()
        return result

    assert run_concurrently(spark, lambda: action("a"), lambda: action("b")) == [
        "a",
        "b",
    ]


def test_failure_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed


def test_default_setting_resets_on_exit_and_preserves_explicit_config(spark):
    session = spark.newSession()
    key = "spark.sql.files.openCostInBytes"
    with pytest.raises(RuntimeError), default_setting(session, key, "1k"):
        assert session.conf.get(key) == "1k"
        raise RuntimeError
    assert session.conf.get(key, None) is None
    session.conf.set(key, "2k")
    with default_setting(session, key, "1k"):
        assert session.conf.get(key) == "2k"
    assert session.conf.get(key) == "2k"
