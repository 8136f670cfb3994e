"""The warehouse: batches of Parquet files, and commits that say which of them count.

Every write fills a new folder that no reader looks into.  A commit then lists
the batches that make up each table from now on.  It is one small file, which is
complete or doesn't count, so any number of tables change at once, nothing is
renamed, and a run that stops leaves all tables as they were, on object stores
too.  One run may write at a time; a second one fails at its commit.

Facts are stored by the month of sale, so that a load reads only the months it
brings sales for.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.model import FACT_TABLE, MONTH, WAREHOUSE_TABLES, table_schema


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: dict[str, set[str]] = {}

    # Hadoop file system access through the session's JVM gateway.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _commits(self) -> list[int]:
        """Numbers of all commit files, newest first, incomplete ones too."""
        fs, folder = self._fs_path(f"{self.root}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}"

    def _listed(self, number: int) -> dict[str, list[str]] | None:
        """What a commit file lists, or None if it is being written or was left by a run that stopped."""
        fs, path = self._fs_path(self._commit_path(number))
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            return None
        finally:
            stream.close()

    def batches(self) -> dict[str, list[str]]:
        """The batches of every table, by the newest complete commit."""
        return next((b for b in map(self._listed, self._commits()) if b is not None), {})

    def version(self) -> int:
        """The number of the newest commit; it rises with every change."""
        return next(iter(self._commits()), 0)

    def commit(self, added: Mapping[str, str] | None = None, replaced: Mapping[str, str] | None = None) -> None:
        """Make staged batches count, all at once: as further rows of a table, or in place of all its rows."""
        now = self.batches()
        for table, batch in (added or {}).items():
            now[table] = [*(b for b in now.get(table, []) if b != batch), batch]
        for table, batch in (replaced or {}).items():
            now[table] = [batch]
        self._write_commit(now)

    def restore(self, version: int) -> None:
        """Make all tables, side tables too, what they were after commit ``version``.

        This is a new commit of the earlier batches, so it can itself be
        undone.  Raises ValueError if there is no such complete commit.
        """
        earlier = self._listed(version) if version in self._commits() else None
        if earlier is None:
            raise ValueError(f"{self.root} has no complete commit {version}")
        self._write_commit(earlier)

    def _write_commit(self, batches: Mapping[str, list[str]]) -> None:
        fs, path = self._fs_path(self._commit_path(self.version() + 1))
        out = fs.create(path, False)  # fails if another run has just written this number
        try:
            out.write(bytearray(json.dumps(batches, indent=1), "utf-8"))
        finally:
            out.close()

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def is_empty(self, table: str) -> bool:
        """Whether no batch makes up ``table``."""
        return not self.batches().get(table)

    def read(self, table: str, schema: StructType | None = None, months: bool = False) -> DataFrame:
        """The stored rows of a table, or of a side table with its ``schema``; none if it was never written.

        With ``months``, facts have their month of sale too; a filter on it
        skips the files of other months.
        """
        return self._read(table, self.batches().get(table, []), schema or table_schema(table), months)

    def _read(self, table: str, batches: list[str], schema: StructType, months: bool = False) -> DataFrame:
        month = [StructField(MONTH, StringType())] if table == FACT_TABLE else []
        names = [*schema.names, *([MONTH] if months else [])]
        if not batches:
            return self.spark.createDataFrame([], StructType([*schema.fields, *month])).select(names)
        stored = StructType([*schema.fields, StructField("batch", StringType()), *month])
        reader = self.spark.read.schema(stored).option("basePath", self.table_path(table))
        return reader.parquet(*(f"{self.table_path(table)}/batch={b}" for b in batches)).select(names)

    def tables(self, months: bool = False) -> dict[str, DataFrame]:
        """All warehouse tables as of one commit."""
        now = self.batches()
        return {t: self._read(t, now.get(t, []), table_schema(t), months and t == FACT_TABLE) for t in WAREHOUSE_TABLES}

    def stage(self, batch: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a batch that doesn't count yet, and read it back.

        This also cuts the lineage of results that several outputs share.
        Names that start with an underscore are for the run alone.
        """
        if name.startswith("_"):
            path = f"{self.root}/_work/{batch}/{name}"
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)
        self._staged.setdefault(batch, set()).add(name)
        path = f"{self.table_path(name)}/batch={batch}"
        if name in WAREHOUSE_TABLES:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in table_schema(name).fields])
        if name == FACT_TABLE:
            by_month = df.withColumn(MONTH, F.date_format("sale_date", "yyyy-MM")).hint("rebalance", F.col(MONTH))
            by_month.write.mode("overwrite").partitionBy(MONTH).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        return self._read(name, [batch], df.schema)

    def append(self, table: str, df: DataFrame, batch: str) -> bool:
        """Append ``df`` as batch ``batch``; False if that batch is in the table already."""
        if batch in self.batches().get(table, []):
            return False
        self.stage(batch, table, df)
        self.commit({table: batch})
        return True

    def drop_work(self, batch: str) -> None:
        """Remove what this run wrote for itself, and its batches that no commit names."""
        now = self.batches()
        unused = [f"{self.table_path(t)}/batch={batch}" for t in self._staged.pop(batch, set()) if batch not in now.get(t, [])]
        for path in [f"{self.root}/_work/{batch}", *unused]:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
