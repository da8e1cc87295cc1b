"""Exceptions and warnings for invalid input, in addition to the report tables that jobs write."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("plumewatch")

MAX_LOGGED_EXAMPLES = 5


class BadInputError(ValueError):
    """Raised with ``strict=True`` for input that a job would otherwise report and skip."""


def raise_on_findings(findings: DataFrame, description: str) -> None:
    """Raise :class:`BadInputError` with an example row if ``findings`` is not empty."""
    example = findings.first()
    if example is not None:
        details = ", ".join(
            f"{name}={value!r}" for name, value in example.asDict().items()
        )
        raise BadInputError(f"{description}: {details}")


def log_report_warnings(report: DataFrame, table_name: str) -> None:
    """Log the first few ``message`` values and refer to the full report table for the rest."""
    examples = report.select("message").take(MAX_LOGGED_EXAMPLES + 1)
    for example in examples[:MAX_LOGGED_EXAMPLES]:
        logger.warning("%s", example.message)
    if len(examples) > MAX_LOGGED_EXAMPLES:
        logger.warning("The table '%s' lists the rest.", table_name)
