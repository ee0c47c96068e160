"""Report a model's evaluation metrics on its holdout period."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fleetledger.sources.tables import save_table

_LOG = logging.getLogger(__name__)


def report_quality(metrics: DataFrame, output: str) -> None:
    """Save a single row of metrics to the table ``output/quality`` and log it."""
    saved_metrics = save_table(metrics, f"{output}/quality")
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info("held-out quality of %s: %s", output, saved_metrics.first().asDict())
