"""Files of a landing folder: listed by the session, opened by byte range in tasks.

Spark's own file sources skip every name that starts with ``_`` or ``.``, and
hold a whole file in one cell when its bytes are wanted. Tasks therefore open
such files themselves, through the file systems that pyarrow supports (local
and mounted folders, HDFS, S3, Google Cloud Storage, Azure).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Ship these helpers by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """``path, modificationTime, length`` of the files below ``folder`` whose names end in ``suffix``.

    Names starting with ``_`` or ``.`` are listed too. Only file metadata is
    read. A missing folder gives an empty listing.
    """
    import datetime

    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(jvm_path):
        files = fs.listFiles(jvm_path, True)
        while files.hasNext():
            status = files.next()
            path = status.getPath().toString()
            if path.endswith(suffix):
                changed = datetime.datetime.fromtimestamp(status.getModificationTime() / 1000, datetime.timezone.utc)
                found.append((path, changed, status.getLen()))
    return spark.createDataFrame(found, LISTING_SCHEMA)


def open_file(path: str):
    """A seekable, readable file for a path as Spark lists it (``file:/a b.zip``, ``s3a://bucket/x``)."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest if colon and "/" not in scheme else path).lstrip("/"))
    authority, _, name = rest.removeprefix("//").partition("/")
    system, base = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{authority}/")
    return system.open_input_file(f"{base.rstrip('/')}/{name}")
