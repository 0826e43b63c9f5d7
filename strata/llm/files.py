"""Binary files in the cluster's shared storage, written and read inside tasks.

Paths are URIs of any store that Arrow knows (file, hdfs, s3, gs, abfs). A task writes under a name that no other
attempt uses, and a file counts only once its name is in the table that the job
returns, so retried and speculative tasks leave no doubt about what is valid.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs

from strata.session import new_run_folder


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def output_folder(spark, name: str) -> str:
    """A new folder in the shared storage, as a full URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_folder(spark, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(path).toString().replace("file:/", "file:///", 1).replace("file://///", "file:///")


def create(folder: str, prefix: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file that only this call writes: its URI and a stream to it."""
    uri = f"{folder}/{prefix}-{uuid.uuid4().hex}{suffix}"
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_file(uri: str) -> BinaryIO:
    """A file for reading and seeking."""
    store, path = _resolve(uri)
    return store.open_input_file(path)
