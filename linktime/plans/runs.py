"""Job outputs: one folder per run, containing its predictions and reports."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linktime.parallel import parallel_map
from linktime.sources import files
from linktime.sources.scratch import new_folder
from linktime.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The results of a job. Its DataFrames read from ``folder`` without recomputation."""

    folder: str
    predictions: DataFrame
    reports: Mapping[str, DataFrame]
    model: Any = None


class RunFolder:
    """The output folder for one run, under ``output`` or, by default, the shared scratch folder.

    Each run gets a unique path, so runs never overwrite each other.
    """

    def __init__(self, spark: SparkSession, job_name: str, output: str | None = None):
        self._spark = spark
        run_id = f"{job_name}-{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        self.path = (
            files.join(output, run_id) if output else new_folder(spark, job_name)
        )

    def write_predictions(self, predictions: DataFrame) -> DataFrame:
        """Write the predictions and return the written table for use in reports."""
        return write_table(predictions, files.join(self.path, "predictions"))

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a report to ``reports/{name}`` and return the written table."""
        path = files.join(self.path, "reports", name)
        log.info("writing the report %s", path)
        return write_table(report, path)

    def finish(
        self,
        predictions: DataFrame,
        reports: Mapping[str, DataFrame],
        model: Any = None,
    ) -> Run:
        """Write all reports in parallel and return the completed ``Run``."""
        written = parallel_map(
            self._spark, lambda item: self.write_report(*item), reports.items()
        )
        return Run(
            self.path, predictions, dict(zip(reports, written, strict=True)), model
        )
