"""Reporting of job results. Full results are stored in tables; only a limited number of rows is logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fleetmart.sources.store import TableStore

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 50


def record_test_results(
    store: TableStore, table_name: str, report: DataFrame
) -> DataFrame:
    """Run data tests, store one result row per test, and log those that did not pass."""
    results = report.toArrow()
    for result in results.to_pylist():
        if result["status"] != "PASS":
            log.warning("%(status)s %(table_name)s.%(test)s: %(failures)d", result)
    return store.write(table_name, store.spark.createDataFrame(results).coalesce(1))


def warn_about(problems: DataFrame, title: str) -> None:
    """Log up to ``_MAX_LOGGED_ROWS`` rows of a stored problem report as warnings."""
    rows = problems.take(_MAX_LOGGED_ROWS + 1)
    for row in rows[:_MAX_LOGGED_ROWS]:
        log.warning(
            "%s: %s",
            title,
            ", ".join(str(value) for value in row if value not in (None, "")),
        )
    if len(rows) > _MAX_LOGGED_ROWS:
        log.warning("%s: the job's report table lists more", title)
