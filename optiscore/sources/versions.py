"""Tables in versions: a new one is complete before readers turn to it.

Each write goes to a folder of its own.  A small pointer file, written last, says which
folder holds each partition, so that a run that stops half-way, however late, leaves
all rows of the table as they were.  Pointers are numbered, and none is written
twice: of two runs that replace a table at once, the later one fails.

Folders that the pointer no longer names stay on storage.  ``unused_folders`` lists
them for whoever is in charge of removing old data.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

POINTERS = "_versions"


@dataclass(frozen=True)
class Version:
    """What a table holds: its schema, and the folder of each partition.

    A partition without a folder has no rows; one that is not listed was never written.
    A set of tables that belong together is kept alike, with a folder for each table.
    """

    number: int = 0
    schema: StructType | None = None
    folders: dict[str, str | None] | None = None


def _storage(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, path: str) -> list[str]:
    storage, place = _storage(spark, path)
    if not storage.exists(place):
        return []
    return sorted(entry.getPath().getName() for entry in storage.listStatus(place))


def new_folder() -> str:
    """Name of a folder for a new version, below its table."""
    return f"version={uuid.uuid4().hex[:12]}"


def partitions(spark: SparkSession, path: str) -> list[str]:
    """Folders ``column=value`` that a partitioned write made below ``path``."""
    return [name for name in _names(spark, path) if "=" in name]


def current(spark: SparkSession, path: str) -> Version:
    """The latest complete version of a table; number 0 if it has none."""
    for name in reversed([n for n in _names(spark, os.path.join(path, POINTERS)) if n.endswith(".json")]):
        storage, place = _storage(spark, os.path.join(path, POINTERS, name))
        stream = storage.open(place)
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        # A pointer that is still being written is empty.
        if text.endswith("\n"):
            content = json.loads(text)
            schema = StructType.fromJson(content["schema"]) if content["schema"] else None
            return Version(int(name.removesuffix(".json")), schema, content["folders"])
    return Version()


def switch(spark: SparkSession, path: str, before: Version, folders: dict[str, str | None],
           schema: StructType | None = None) -> Version:
    """Let readers of a table turn from version ``before`` to these folders."""
    after = replace(before, number=before.number + 1, schema=schema, folders=folders)
    storage, place = _storage(spark, os.path.join(path, POINTERS, f"{after.number:012d}.json"))
    # Fails if another run has written this number.
    stream = storage.create(place, False)
    try:
        content = {"schema": schema.jsonValue() if schema else None, "folders": folders}
        stream.write(bytearray(json.dumps(content).encode() + b"\n"))
    finally:
        stream.close()
    return after


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier or unfinished versions that hold nothing of the current one.

    Readers that began before the last switch may still need them.
    """
    used = {folder for folder in (current(spark, path).folders or {}).values() if folder}
    return [os.path.join(path, name) for name in _names(spark, path) if name.startswith("version=") and name not in used]
