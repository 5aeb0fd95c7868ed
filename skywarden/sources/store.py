"""A store: a folder of tables that change together, all or nothing.

A change writes its new files into fresh folders and then adds one record to
the store's log. The record lists the folders that make up every table from
then on, so readers see a change only once all of its files are there. What a
stopped change left behind is in no record and is never read. Records and
files are never altered; old ones can be deleted by hand.

A table can be split by the values of one column. Its parts are then listed
one by one, and a change can replace some and leave the files of all others.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .versions import path_exists

LOG = "_log"
WHOLE = ""  # the only part of a table that isn't split


def _files(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    files, place = _files(spark, path)
    return [status.getPath().getName() for status in files.listStatus(place)]


def _record(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number of the last record, counting broken ones, and the tables of the last whole one."""
    numbers = sorted((int(name) for name in _names(spark, f"{root}/{LOG}") if name.isdigit()), reverse=True)
    for number in numbers:
        text = "\n".join(row.value for row in spark.read.text(f"{root}/{LOG}/{number:012d}", wholetext=True).collect())
        if text.endswith("}\n"):  # the line's end comes last
            return numbers[0], json.loads(text)
    return (numbers[0] if numbers else 0), {}


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    return name in _record(spark, root.rstrip("/"))[1]


def _read(spark: SparkSession, root: str, name: str, parts: dict, schema: StructType | None) -> DataFrame:
    folders = sorted({folder for found in parts["folders"].values() for folder in found})
    reader = spark.read.schema(schema or StructType.fromJson(parts["schema"]))
    if not folders:
        return spark.createDataFrame([], schema or StructType.fromJson(parts["schema"]))
    return reader.option("basePath", f"{root}/{name}").parquet(*(f"{root}/{name}/{folder}" for folder in folders)).drop("change")


def read_stored(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Table ``name`` as the last change left it. A split table also has the column it is split by."""
    root = root.rstrip("/")
    return _read(spark, root, name, _record(spark, root)[1][name], schema)


class Change:
    """New contents for some tables of the store at ``root``, in force after :meth:`commit`.

    Tables read from the store while a change is written are those before it.
    Two changes that began from the same record can't both be committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.number, self.tables = _record(spark, self.root)

    def _write(self, name: str, rows: DataFrame, by: str | None) -> dict[str, list[str]]:
        label = f"change={self.number + 1}-{uuid.uuid4().hex[:8]}"
        path, writer = f"{self.root}/{name}/{label}", rows.write
        (writer.partitionBy(by) if by else writer).parquet(path)
        if by is None:
            return {WHOLE: [label]}
        return {part: [f"{label}/{part}"] for part in _names(self.spark, path) if part.startswith(f"{by}=")}

    def _put(self, name: str, rows: DataFrame, folders: dict) -> None:
        self.tables = self.tables | {name: {"schema": json.loads(rows.schema.json()), "folders": folders}}

    def _before(self, name: str) -> dict[str, list[str]]:
        return self.tables.get(name, {"folders": {}})["folders"]

    def replace(self, name: str, rows: DataFrame, by: str | None = None) -> None:
        """Let the table hold ``rows`` and nothing else."""
        self._put(name, rows, self._write(name, rows, by))

    def append(self, name: str, rows: DataFrame, by: str | None = None) -> None:
        """Add ``rows`` to the table."""
        before, new = self._before(name), self._write(name, rows, by)
        self._put(name, rows, before | {part: before.get(part, []) + folders for part, folders in new.items()})

    def replace_parts(self, name: str, rows: DataFrame, by: str) -> None:
        """Let ``rows`` take the place of those parts of the table that they fall into."""
        self._put(name, rows, self._before(name) | self._write(name, rows, by))

    def commit(self) -> None:
        """Bring the change into force. Fails if another change was committed since this one began."""
        files, place = _files(self.spark, f"{self.root}/{LOG}/{self.number + 1:012d}")
        out = files.create(place, False)  # fails if the record is there
        try:
            out.write((json.dumps(self.tables) + "\n").encode())
        finally:
            out.close()
