"""Reports run one by one, each behind its own guard."""

from salesmart.plans.reports import run_reports


def test_sql_and_functions_run_and_failures_are_logged(spark, caplog):
    tables = lambda: {"shops": spark.range(3)}
    reports = (("few", "SELECT id FROM {shops} WHERE id > 0"), ("broken", lambda t: t["absent"]), ("all", lambda t: t["shops"]))
    got = [tuple(r) for r in run_reports(spark, tables, reports=reports).collect()]
    assert got == [("few", "ok", 2), ("broken", "error", None), ("all", "ok", 3)]
    assert "broken" in caplog.text and "absent" in caplog.text
