"""An object store (a folder on any filesystem ``pyarrow.fs`` reaches) read as a table.

``binaryFile`` skips zero-byte files and names starting with '_' or '.', which a
mirror must see, so the store is listed by a Python data source instead. Listing is
split by top-level prefix: each prefix is listed and read by its own task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

STORE_SCHEMA = "key string, size bigint, last_modified timestamp, content binary"


def _fs(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


class _Prefix(InputPartition):
    def __init__(self, path: str | None):
        super().__init__(path)
        self.path = path


class ObjectStoreReader(DataSourceReader):
    def __init__(self, root: str, with_content: bool):
        self.root = root
        self.with_content = with_content

    def partitions(self):
        from pyarrow import fs

        filesystem, base = _fs(self.root)
        infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
        parts = [_Prefix(i.path) for i in infos if i.type == fs.FileType.Directory]
        return parts + [_Prefix(None)]

    def read(self, partition):
        from pyarrow import fs

        filesystem, base = _fs(self.root)
        base = base.rstrip("/")
        if partition.path is None:
            infos = [i for i in filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
                     if i.type == fs.FileType.File]
        else:
            infos = [i for i in filesystem.get_file_info(fs.FileSelector(partition.path, recursive=True))
                     if i.type == fs.FileType.File]
        for info in infos:
            key = info.path[len(base) + 1:]
            mtime = info.mtime
            if mtime is not None and mtime.tzinfo is None:
                mtime = mtime.replace(tzinfo=dt.timezone.utc)
            content = None
            if self.with_content:
                with filesystem.open_input_stream(info.path, compression=None) as f:
                    content = f.read()
            yield (key, info.size, mtime, content)


class ObjectStoreSource(DataSource):
    """``spark.read.format("objectstore").option("path", root)``: every key of the store."""

    @classmethod
    def name(cls):
        return "objectstore"

    def schema(self):
        return STORE_SCHEMA

    def reader(self, schema):
        return ObjectStoreReader(self.options["path"], self.options.get("content", "true") == "true")


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ObjectStoreSource)


def read_store(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """Every object under ``root`` as (key, size, last_modified, content)."""
    register(spark)
    return (spark.read.format("objectstore").option("path", root)
            .option("content", "true" if with_content else "false").load())
