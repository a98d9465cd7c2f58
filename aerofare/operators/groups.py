"""Groups of training rows stored apart, so that each model reads the rows of its groups only.

A group's rows are dealt over parts by their key, as many as its size asks for, and lie
in order within a part. A hot group is thus written and read by many tasks, and where a
row stands depends on nothing but the rows of its own group: seeded fits on a group do
not change with the other groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.columns import KEY

#: Rows that one task of a fit takes.
PART_ROWS = 500_000
#: Groups that get a model each. Every one is planned by the driver.
MAX_GROUPS = 20_000


class TooManyGroups(ValueError):
    """More groups than models can be planned for."""


@dataclass(frozen=True)
class Group:
    """One group: its value, its number in value order, its rows and the parts they lie in."""

    value: str | None
    number: int
    rows: int
    parts: int


@dataclass(frozen=True)
class GroupedRows:
    """Written rows with the columns ``group`` (a group's number) and ``part``."""

    path: str
    groups: list[Group]

    def read(self, spark: SparkSession, groups: list[Group]) -> DataFrame:
        """The rows of some groups; no other group's files are opened."""
        return spark.read.parquet(self.path).filter(F.col("group").isin([g.number for g in groups])).drop("group", "part")


def write_groups(rows: DataFrame, by: str, path: str, part_rows: int = PART_ROWS) -> GroupedRows:
    """Write ``rows`` under ``path``, apart by the text column ``by``; a null value is a group too."""
    spark = rows.sparkSession
    counts = rows.groupBy(by).agg(F.count("*").alias("n")).limit(MAX_GROUPS + 1).collect()
    if len(counts) > MAX_GROUPS:
        raise TooManyGroups(f"{by} has more than {MAX_GROUPS} values")
    counts.sort(key=lambda r: (r[by] is not None, r[by]))
    groups = [Group(r[by], i, r["n"], -(-r["n"] // part_rows)) for i, r in enumerate(counts)]
    plan = spark.createDataFrame([(g.value, g.number, g.parts) for g in groups], "value string, `group` int, parts int")
    placed = rows.join(F.broadcast(plan), F.col(by).eqNullSafe(F.col("value"))).drop("value")
    placed = placed.withColumn("part", F.pmod(F.xxhash64(*KEY), "parts").cast("int")).drop("parts")
    tasks = max(1, min(sum(g.parts for g in groups), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    placed.repartition(tasks, "group", "part").sortWithinPartitions("group", "part", *KEY).write.partitionBy("group", "part").parquet(path)
    return GroupedRows(path, groups)
