"""Operational job reports, written in full to a directory and summarized in the log."""

import logging

from pyspark.sql import DataFrame

from barloom.operators.revisions import flag_count_mismatches
from barloom.sources.folders import write_folder

log = logging.getLogger(__name__)


def report_findings(findings: DataFrame, path: str, description: str) -> DataFrame:
    """Write rows that need attention, and log a warning with the row count if there are any."""
    report = write_folder(findings, path)
    if count := report.count():
        log.warning("%d %s, listed in %s", count, description, path)
    return report


def report_unresolved(tokens: DataFrame, path: str) -> DataFrame:
    """Report the symbols for which no instrument token was found."""
    return report_findings(
        tokens.filter("instrument_token IS NULL"),
        path,
        "symbols have no token and are not fetched",
    )


def report_counts(counts: DataFrame, path: str, label: str = "symbols") -> DataFrame:
    """Write a load's ``batch_count`` and ``stored_count``. A ``mismatch`` is reported, but doesn't fail the load."""
    report = write_folder(flag_count_mismatches(counts), path)
    if mismatch_count := report.filter("mismatch").count():
        log.warning(
            "%d %s have other counts stored than fetched, flagged in %s",
            mismatch_count,
            label,
            path,
        )
    return report


def report_metrics(metrics: DataFrame, path: str, label: str) -> DataFrame:
    """Write and log a single row of metrics."""
    report = write_folder(metrics, path)
    log.info("%s: %s", label, report.first().asDict())
    return report
