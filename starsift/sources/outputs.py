"""Output paths for the built-in queries' models and tables. Unlike scratch data, outputs outlive the application."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from starsift.sources.files import list_names
from starsift.sources.scratch import get_shared_folder

logger = logging.getLogger(__name__)

OUTPUT_DIR_CONF_KEY = "spark.starsift.output.dir"


def new_output_path(spark: SparkSession, job_name: str) -> str:
    """Log and return a unique output path for one run of the job. The library never deletes it."""
    path = f"{_get_job_folder(spark, job_name)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    logger.info("writing %s to %s", job_name, path)
    return path


def get_latest_output_path(spark: SparkSession, job_name: str) -> str:
    """Return the output path of the job's most recently started run, from this application or an earlier one."""
    job_dir = _get_job_folder(spark, job_name)
    runs = list_names(spark, job_dir)
    if not runs:
        raise FileNotFoundError(f"no run has written to {job_dir}")
    return f"{job_dir}/{runs[-1]}"


def _get_job_folder(spark: SparkSession, job_name: str) -> str:
    root = (
        spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
        or f"{get_shared_folder(spark)}/starsift-output"
    )
    return f"{root}/{job_name}"
