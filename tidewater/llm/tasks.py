"""Running Python functions over Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

import tidewater

# Rows are handed over in batches of about so much. A task holds several batches at once, in Spark and in Python.
BATCH_LIMIT, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(tidewater.__file__)))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package importable by workers that see the same files.

    On a cluster without a shared installation, pass the package with ``--py-files``. Batches are
    limited by bytes; a limit that the session already has is left as it is.
    """
    if df.sparkSession.conf.get(BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(BATCH_LIMIT, BATCH_SIZE)
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([_PACKAGE_ROOT, *filter(None, paths)])
    return df.mapInArrow(run, schema)
