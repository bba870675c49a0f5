"""Stored tables whose new versions appear all at once.

Every write goes to a folder of its own. A small catalogue file says which folder a table's rows
are in; ``publish`` adds the next catalogue only when all tables of a change are complete. A
run that fails part-way leaves every table as it was, and no reader sees half a change.

Snapshot tables hold one snapshot for each date. Replacing a date writes that date only, and
each date keeps a note of the input it was made from.

Folders of earlier versions stay for readers that still use them; a retention rule of the
store can remove them. One run at a time may change a root: of two, the second fails.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vorpark.session import create_text, list_names, read_text

CATALOGUE = "_catalogue"


class Catalogue:
    """The latest catalogue of a root folder, as a JSON object that can be changed and published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        numbers = [int(name) for name in list_names(spark, f"{self.root}/{CATALOGUE}") if name.isdigit()]
        self._last = max(numbers, default=0)
        text = read_text(spark, self._file()) if numbers else None
        self.entries: dict = json.loads(text) if text else {}

    def _file(self) -> str:
        return f"{self.root}/{CATALOGUE}/{self._last:010d}"

    def publish(self) -> None:
        """Make every change since this object was created visible, in one step."""
        self._last += 1
        create_text(self.spark, self._file(), json.dumps(self.entries))


class Tables(Catalogue):
    """Tables and snapshot tables under one root. Changes show here at once, elsewhere when published."""

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def _new_folder(self, name: str) -> str:
        return f"{name}/version={uuid.uuid4().hex}"

    def _schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(self.entries[name]["schema"])

    def location(self, name: str) -> str:
        return f"{self.root}/{self.entries[name]['folder']}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows, which ``df`` may read, and return the new ones."""
        folder = self._new_folder(name)
        df.write.parquet(f"{self.root}/{folder}")
        self.entries[name] = {"folder": folder, "schema": df.schema.jsonValue()}
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(self.location(name))

    def remove(self, name: str) -> None:
        """Forget a table; its files stay."""
        self.entries.pop(name, None)

    def write_snapshots(self, name: str, df: DataFrame, made_from: Mapping[dt.date, str],
                        date_col: str = "projection_date") -> None:
        """Replace the snapshots of the dates in ``made_from`` by the rows of ``df``.

        ``made_from`` notes each date's input. A date without rows ends with an empty snapshot.
        """
        folder = self._new_folder(name)
        df.write.partitionBy(date_col).parquet(f"{self.root}/{folder}")
        written = set(list_names(self.spark, f"{self.root}/{folder}"))
        dates = dict(self.entries.get(name, {}).get("dates", {}))
        for date, source in made_from.items():
            part = f"{date_col}={date.isoformat()}"
            dates[date.isoformat()] = {"folder": f"{folder}/{part}" if part in written else None, "made_from": source}
        self.entries[name] = {"schema": df.schema.jsonValue(), "dates": dates}

    def snapshot_dates(self, name: str) -> dict[dt.date, str]:
        """Each stored date with the note of its input."""
        dates = self.entries.get(name, {}).get("dates", {})
        return {dt.date.fromisoformat(day): entry["made_from"] for day, entry in sorted(dates.items())}

    def snapshots(self, name: str, up_to: dt.date | None = None, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Stored rows, of some dates only if given: no other date's files are listed or read."""
        schema = self._schema(name)
        wanted = None if dates is None else {day.isoformat() for day in dates}
        folders = [
            f"{self.root}/{entry['folder']}" for day, entry in sorted(self.entries[name]["dates"].items())
            if entry["folder"] and (up_to is None or day <= up_to.isoformat()) and (wanted is None or day in wanted)
        ]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*folders).select(*schema.names)
