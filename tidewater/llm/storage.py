"""Intermediate tables and binary files in the folder that the cluster shares.

The folder is the one named by ``spark.checkpoint.dir``. It may be on any store that pyarrow can
open; files are written under names of their own for every attempt of a task, and only attempts
that succeed are listed in the resulting table, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from tidewater.sources.storage import run_folder, shared_root


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute the table once and keep it in the shared folder, without its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the table as Parquet in a new shared folder and read it back; smaller than a checkpoint."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def open_for_writing(path: str):
    """A stream to a new file in the shared folder; its folder is created if needed."""
    store, name = _open(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    return store.open_output_stream(name)


@contextmanager
def new_file(folder: str):
    """A new file below ``folder``: its path and a stream to write to."""
    path = f"{folder}/{uuid.uuid4().hex}"
    with open_for_writing(path) as out:
        yield path, out


def map_file(path: str) -> np.memmap | np.ndarray:
    """The bytes of a file, memory-mapped. A file in a remote store is copied to a local temporary
    file first, which the system frees as soon as the process ends."""
    store, base = _open(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(base, np.uint8, "r") if os.path.getsize(base) else np.zeros(0, np.uint8)
    with store.open_input_stream(base) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, np.uint8, "r") if copy.tell() else np.zeros(0, np.uint8)
