"""Tables cut into parts that are replaced one by one.

A write puts the rows of each part it touches into a folder ``<part>=<value>/write=<number>`` and
then creates the marker ``_writes/<number>``. Readers take, of each part, the latest write that
has a marker. So a write costs as much as the parts it touches, a reader sees a write in all its
parts or in none, and one that breaks off leaves no trace in what is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from modulake.sources.store import create_marker, delete_made, list_names, matching_paths


class TableParts:
    """A table under ``root`` whose rows have the columns of ``schema``; ``part`` is one of them, a whole number."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, part: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part = part
        self._made: dict[int, list[int]] = {}

    def _marked(self, kind: str) -> set[int]:
        return {int(n) for n in list_names(self.spark, f"{self.root}/{kind}") if n.isdigit()}

    def _writes(self) -> dict[int, set[int]]:
        """Numbers of the writes that each part has a folder of, finished or not."""
        found: dict[int, set[int]] = {}
        for path in matching_paths(self.spark, f"{self.root}/{self.part}=*/write=*"):
            value, number = (name.split("=")[1] for name in path.split("/")[-2:])
            found.setdefault(int(value), set()).add(int(number))
        return found

    def _folder(self, value: int, number: int) -> str:
        return f"{self.root}/{self.part}={value}/write={number:012d}"

    def _current(self, before: int | None = None) -> dict[int, int]:
        done = {n for n in self._marked("_writes") if before is None or n < before}
        return {value: max(numbers & done) for value, numbers in sorted(self._writes().items()) if numbers & done}

    def parts(self) -> list[int]:
        """Values of the parts that hold rows."""
        return list(self._current())

    def read(self, values: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, or those of some parts only, or those from before the write of that number."""
        folders = [self._folder(v, n) for v, n in self._current(before).items() if values is None or v in values]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*(f for f in self.schema.fields if f.name != self.part), self.schema[self.part], StructField("write", LongType())])
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders).select(*self.schema.names)

    def replace(self, rows: DataFrame, number: int | None = None) -> int:
        """Replace each part that ``rows`` has rows of; other parts stay as they are.

        Writes apply in the order of their numbers, by default one more than the last. A write that is
        repeated under its number replaces itself. Returns the number. Of the writes that this object
        made, a part's latest two are kept.
        """
        if number is None:
            number = max(self._marked("_claims"), default=-1) + 1
            while not create_marker(self.spark, f"{self.root}/_claims/{number:012d}"):
                number += 1
        named = rows.select(*self.schema.names).withColumn("write", F.lit(f"{number:012d}"))
        # A part is spread over tasks by adaptive execution where it is large.
        named.hint("rebalance", self.part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.part, "write").parquet(self.root)
        create_marker(self.spark, f"{self.root}/_writes/{number:012d}")
        for value, numbers in self._writes().items():
            if number in numbers:
                made = self._made.setdefault(value, [])
                made += [number] * (number not in made)
                for old in made[:-2]:
                    delete_made(self.spark, self._folder(value, old))
                    made.remove(old)
        return number
