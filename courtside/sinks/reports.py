"""Job run reports, logged and written under ``reports`` in the output directory."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtside.filesystem import FileSystem
from courtside.sinks.tables import Table

logger = logging.getLogger(__name__)


def report_figures(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping
) -> None:
    """Log ``metrics`` and write them to ``reports/<name>.json``."""
    payload = json.dumps(metrics, ensure_ascii=False, sort_keys=True)
    FileSystem(spark).write_text(f"{output_dir}/reports/{name}.json", f"{payload}\n")
    logger.info("%s: %s", name, payload)


def report_documents(unreadable_docs: DataFrame, table: Table) -> int:
    """Store a list of unreadable documents, warn if there are any, and return their number."""
    observation = Observation()
    table.replace(unreadable_docs.observe(observation, F.count("*").alias("documents")))
    count = observation.get["documents"]
    if count:
        logger.warning("%d unreadable documents are listed in %s", count, table.path)
    return count


def report_unreadable(
    unreadable_docs: DataFrame, output_dir: str, job_name: str
) -> int:
    """Report a job's unreadable documents in ``reports/<job_name>_unreadable``."""
    table = Table(
        unreadable_docs.sparkSession, output_dir, f"reports/{job_name}_unreadable"
    )
    return report_documents(unreadable_docs, table)
