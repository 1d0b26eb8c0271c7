"""A table of days whose rows are replaced a day at a time, safe against a kill at any moment.

New versions of days are written beside the old ones. A small pointer file names the
version of each day; it is put in place by one rename after all its files are there.
Until then readers, and a later retry, see the days as they were.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parquet options for columns whose values hardly ever repeat: looking each up in a dictionary costs time and saves no room.
PLAIN_COLUMNS = {f"parquet.enable.dictionary#{c}": "false" for c in ("record_id", "flow_id", "event_time", "kafka_ts")}


@dataclass(frozen=True)
class NewDays:
    """Days written beside those in force, with the version that holds each day that has rows."""

    schema: T.StructType
    days: list[str]
    versions: dict[str, str]
    version: str


class DayTable:
    """Rows partitioned by ``event_day`` (``yyyy-MM-dd``) under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._at = lambda *parts: jvm.org.apache.hadoop.fs.Path("/".join((path, *parts)))
        self._fs = self._at().getFileSystem(conf)
        self._replaced: list[str] = []  # made by this object and named by no pointer any more

    def _names(self, *parts: str) -> list[str]:
        at = self._at(*parts)
        return [f.getPath().getName() for f in self._fs.listStatus(at)] if self._fs.exists(at) else []

    def _pointer(self) -> tuple[int, dict]:
        """Number and content of the newest pointer."""
        found = [int(n.removeprefix("days-").removesuffix(".json")) for n in self._names() if n.startswith("days-") and n.endswith(".json")]
        if not found:
            return -1, {"schema": None, "days": {}}
        with_text = self.spark.read.text(f"{self.path}/days-{max(found):012d}.json", wholetext=True)
        return max(found), json.loads(with_text.first()[0])

    def _read(self, schema: T.StructType, versions: dict[str, str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        with_version = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        folders = [f"{self.path}/version={v}/event_day={d}" for d, v in versions.items()]
        return self.spark.read.schema(with_version).option("basePath", self.path).parquet(*folders).select(*schema.names)

    def read(self, days: list[str] | None = None) -> DataFrame | None:
        """The rows of all days, or of ``days``, as they are now; None before the first write."""
        _, now = self._pointer()
        if now["schema"] is None:
            return None
        wanted = {d: v for d, v in now["days"].items() if days is None or d in days}
        return self._read(T.StructType.fromJson(now["schema"]), wanted)

    def write(self, rows: DataFrame, days: list[str]) -> NewDays:
        """Write ``rows`` as all there is of ``days``; they count once :meth:`switch` is called."""
        version = uuid.uuid4().hex
        # Rows are sorted by day for writing, and dates sort faster than their texts.
        by_date = rows.select(*(c for c in rows.columns if c != "event_day"), F.col("event_day").cast("date"))
        by_date.write.options(**PLAIN_COLUMNS).partitionBy("event_day").parquet(f"{self.path}/version={version}")
        written = [n.removeprefix("event_day=") for n in self._names(f"version={version}") if n.startswith("event_day=")]
        schema = T.StructType([*by_date.schema.fields[:-1], T.StructField("event_day", T.StringType())])
        return NewDays(schema, days, dict.fromkeys(sorted(written), version), version)

    def read_new(self, new: NewDays) -> DataFrame:
        """The rows of days that do not count yet."""
        return self._read(new.schema, new.versions)

    def switch(self, new: NewDays) -> None:
        """Put ``new`` in place of the days it was written for; the other days stay as they are."""
        number, now = self._pointer()
        kept = {d: v for d, v in now["days"].items() if d not in new.days}
        self._switch(number + 1, {"schema": new.schema.jsonValue(), "days": kept | new.versions})
        self._replaced.append(new.version)

    def replace(self, rows: DataFrame, days: list[str]) -> None:
        """Let ``rows`` be all there is of ``days``; the other days stay as they are."""
        self.switch(self.write(rows, days))

    def _switch(self, number: int, pointer: dict) -> None:
        new = self._at(f"new-{uuid.uuid4().hex}")
        out = self._fs.create(new)
        out.write(bytearray(json.dumps(pointer).encode()))
        out.close()
        if not self._fs.rename(new, self._at(f"days-{number:012d}.json")):
            raise RuntimeError(f"another writer has changed {self.path}")

    def tidy(self) -> None:
        """Remove the versions this object has written and since replaced; nobody may still be reading them."""
        used = set(self._pointer()[1]["days"].values())
        for version in [v for v in self._replaced if v not in used]:
            self._fs.delete(self._at(f"version={version}"), True)
            self._replaced.remove(version)
