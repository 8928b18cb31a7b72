"""Lakehouse tables on plain Parquet.

Tables live at ``<root>/<catalog>/<schema>/<table>``. The catalog is the layer (bronze,
silver, gold, quality, ml), prefixed with ``<env>_`` outside production, so development
runs never touch production tables.

Three table kinds are needed:

* **Append tables** (bronze, run metrics) are partitioned by a batch column. Appending
  replaces only the partitions of the batch being written (dynamic partition overwrite),
  so re-sending a batch leaves the table as after the first append. New columns widen the
  schema; readers merge schemas. ``compact`` joins the files of many batches into a
  versioned table beside them; a batch that still has a folder is read from there.
* **Versioned tables** (marts, quality history) are replaced as a whole. Parquet
  cannot overwrite a folder that the same job is reading, so each write goes to a new
  ``v=<n>`` folder and readers take the highest version that has committed (holds
  ``_SUCCESS``). This assumes one writer per table.
* **Merge tables** (silver) are upserted by key. Each row sits in a partition chosen
  when its key was first written (for silver, the month of the sale) and keeps it when the
  row is later replaced, so a key never moves and a partition never empties. An upsert
  rewrites only the partitions its source rows fall into, with dynamic partition
  overwrite: Spark stages the new files and swaps the touched partitions at commit. A full
  rebuild writes a new version, so readers keep the old table until the new one is whole.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstone.sources import files

_VERSION_PREFIX = "v="
_SCHEMA_FILE = "_columns.json"
# Suffix of the table that holds the joined files of an append table.
_COMPACTED = "_compacted"
# Partition column of merge tables: where a key was first placed; it never changes.
PLACE = "_place"


@dataclass
class Lakehouse:
    """A namespace of tables below ``root``; ``env`` prefixes the catalogs outside prod."""

    spark: SparkSession
    root: str
    env: str = "prod"
    #: Version and batch folders that this object wrote; only these may be deleted again.
    written: set[str] = field(default_factory=set)

    def catalog(self, layer: str) -> str:
        return layer if self.env in ("", "prod") else f"{self.env}_{layer}"

    def path(self, layer: str, schema: str, name: str) -> str:
        return os.path.join(self.root, self.catalog(layer), schema, name)

    # ---- versioned tables -------------------------------------------------------
    def _versions(self, path: str) -> list[int]:
        out = []
        for d in files.list_dirs(self.spark, path):
            if d.startswith(_VERSION_PREFIX) and files.exists(
                self.spark, os.path.join(path, d, "_SUCCESS")
            ):
                out.append(int(d[len(_VERSION_PREFIX):]))
        return sorted(out)

    def _version_path(self, path: str, ahead: int = 0) -> str:
        """Folder of the latest committed version, or of one ``ahead`` of it."""
        return os.path.join(path, f"{_VERSION_PREFIX}{max(self._versions(path), default=0) + ahead:08d}")

    def next_version(self, path: str) -> str:
        """Folder for the next version of something that is not a table, such as a model."""
        return self._version_path(path, ahead=1)

    def commit_version(self, folder: str, about: str) -> None:
        """Let readers find a version folder that is complete; ``about`` is kept with it."""
        files.write_text(self.spark, os.path.join(folder, "_SUCCESS"), about)

    def committed_version(self, path: str, version: int | None = None) -> tuple[str, str]:
        """Folder of the latest committed version, or of the one given, and what was said about it."""
        folder = self._version_path(path) if version is None else os.path.join(path, f"{_VERSION_PREFIX}{version:08d}")
        about = files.read_text(self.spark, os.path.join(folder, "_SUCCESS"))
        if about is None:
            raise FileNotFoundError(f"no committed version at {folder}")
        return folder, about

    def exists(self, layer: str, schema: str, name: str) -> bool:
        return bool(self._versions(self.path(layer, schema, name)))

    def read(self, layer: str, schema: str, name: str) -> DataFrame:
        """The latest committed version of a versioned table."""
        if not self.exists(layer, schema, name):
            raise FileNotFoundError(f"table {self.catalog(layer)}.{schema}.{name} does not exist")
        return self.spark.read.parquet(self._version_path(self.path(layer, schema, name)))

    def read_or_none(self, layer: str, schema: str, name: str) -> DataFrame | None:
        return self.read(layer, schema, name) if self.exists(layer, schema, name) else None

    def replace(self, df: DataFrame, layer: str, schema: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version (data and schema replaced) and return the
        table read back, which also cuts the lineage of the computation."""
        target = self._version_path(self.path(layer, schema, name), ahead=1)
        writer = (df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")) \
            .write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self.written.add(target)
        return self.read(layer, schema, name)

    def drop_outdated(self, layer: str, schema: str, name: str,
                      keep_for: dt.timedelta = dt.timedelta(0)) -> list[str]:
        """Delete the versions that are no longer current from disk.

        Versions replaced less than ``keep_for`` ago stay for readers that still use them. A
        version that another run wrote is never deleted here; those left are returned, for the
        storage's own clean-up rules."""
        path, expired, left = self.path(layer, schema, name), [], []
        folders = [os.path.join(path, f"{_VERSION_PREFIX}{v:08d}") for v in self._versions(path)]
        for old, newer in zip(folders[:-1], folders[1:], strict=True):
            (expired if self._age(os.path.join(newer, "_SUCCESS")) >= keep_for else left).append(old)
        return left + self.drop_own(expired)

    def _age(self, path: str) -> dt.timedelta:
        return dt.timedelta(seconds=files.seconds_since_change(self.spark, path))

    def drop_own(self, folders: list[str]) -> list[str]:
        """Delete those of ``folders`` that this run wrote; the others are returned."""
        for folder in self.written.intersection(folders):
            files.delete(self.spark, folder)
        return [folder for folder in folders if folder not in self.written]

    def stored_rows(self, layer: str, schema: str, name: str) -> DataFrame:
        """Every row in the table's data files on disk, outdated ones included, without columns."""
        paths = [p for p in (self.path(layer, schema, name), self.path(layer, schema, name + _COMPACTED))
                 if files.exists(self.spark, p)]
        return self.spark.read.option("recursiveFileLookup", True).schema("_none int").parquet(*paths)

    def exists_path(self, path: str) -> bool:
        return files.exists(self.spark, path)

    # ---- merge tables -----------------------------------------------------------
    def _read_placed(self, layer: str, schema: str, name: str) -> DataFrame | None:
        if not self.exists(layer, schema, name):
            return None
        path = self._version_path(self.path(layer, schema, name))
        merged = self.spark.read.parquet(path).schema
        fields = [T.StructField(f.name, T.StringType()) if f.name == PLACE else f
                  for f in merged.fields]
        return self.spark.read.schema(T.StructType(fields)).parquet(path)

    def read_merged(self, layer: str, schema: str, name: str) -> DataFrame | None:
        placed = self._read_placed(layer, schema, name)
        return None if placed is None else placed.drop(PLACE)

    def replace_merged(self, df: DataFrame, layer: str, schema: str, name: str,
                       place_by: Column, complete: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Write ``df``, a full rebuild, as the next version of a merge table.

        ``complete`` works on the rows once they have moved to their partition. Columns that it
        derives from others need not move."""
        placed = df.withColumn(PLACE, place_by).hint("rebalance", PLACE).transform(complete)
        target = self._version_path(self.path(layer, schema, name), ahead=1)
        placed.write.mode("overwrite").partitionBy(PLACE).parquet(target)
        self.written.add(target)
        return self.read_merged(layer, schema, name)

    def merge(self, source: DataFrame, layer: str, schema: str, name: str, keys: list[str],
              place_by: Column) -> DataFrame:
        """Upsert ``source`` (one row per non-NULL key) into a merge table: a matched row
        is replaced whole, a new key inserted, every other row kept; a NULL key matches
        nothing. Only the partitions receiving source rows are rewritten."""
        target = self._read_placed(layer, schema, name)
        if target is None:
            return self.replace_merged(source, layer, schema, name, place_by)
        staging = os.path.join(self.root, "_staging", uuid.uuid4().hex)
        # The source is computed and written once; everything after reads the files.
        given = self._staged(source, os.path.join(staging, "source"))
        touched = given.select(*keys).dropna().distinct()
        # A key already in the table keeps its partition, even the NULL partition.
        placed = target.join(touched, keys, "left_semi").select(
            *keys, PLACE, F.lit(True).alias("_found"))
        src = self._staged(given.join(placed, keys, "left")
                           .withColumn(PLACE, F.when(F.col("_found"), F.col(PLACE)).otherwise(place_by))
                           .drop("_found"), os.path.join(staging, "placed"))
        # One value per partition (months of sales): small by construction, so the list
        # is read to the driver and pushed into the scan as a partition filter.
        parts = [r[PLACE] for r in src.select(PLACE).distinct().collect()]
        keep = F.col(PLACE).isin([p for p in parts if p is not None])
        if None in parts:
            keep = keep | F.col(PLACE).isNull()
        old = target.filter(keep)
        kept = old.join(touched, keys, "left_anti")
        out = kept.unionByName(src.select(*old.columns), allowMissingColumns=True)
        # Rebalance by partition: adaptive execution sizes the files of each rewritten
        # partition (splitting large ones), instead of every task writing a small file
        # into every partition.
        (out.hint("rebalance", PLACE).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PLACE).parquet(self._version_path(self.path(layer, schema, name))))
        files.delete(self.spark, staging)
        return self.read_merged(layer, schema, name)

    def _staged(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ---- append tables ----------------------------------------------------------
    def append_path(self, layer: str, schema: str, name: str) -> str:
        return self.path(layer, schema, name)

    def _appended_schema(self, path: str) -> T.StructType | None:
        text = files.read_text(self.spark, os.path.join(path, _SCHEMA_FILE))
        return None if text is None else T.StructType.fromJson(json.loads(text))

    def append(self, df: DataFrame, layer: str, schema: str, name: str, batch_col: str) -> None:
        """Append ``df`` partitioned by ``batch_col``; a batch written again replaces its
        earlier copy instead of adding a second one.

        The table's columns are kept in a file beside the data, so that readers need not open
        every data file to learn them."""
        path = self.append_path(layer, schema, name)
        known = self._appended_schema(path) or T.StructType()
        new = [T.StructField(f.name, T.StringType() if f.name == batch_col else f.dataType)
               for f in df.schema.fields if f.name not in known.names]
        if new:
            files.write_text(self.spark, os.path.join(path, _SCHEMA_FILE),
                             T.StructType([*known.fields, *new]).json())
        before = self._batch_folders(path, batch_col)
        (df.hint("rebalance", batch_col).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(batch_col).parquet(path))
        self.written.update(set(self._batch_folders(path, batch_col)).difference(before))

    def _batch_folders(self, path: str, batch_col: str) -> list[str]:
        return [os.path.join(path, d) for d in files.list_dirs(self.spark, path) if d.startswith(f"{batch_col}=")]

    def compact(self, layer: str, schema: str, name: str, batch_col: str,
                keep_for: dt.timedelta = dt.timedelta(0)) -> list[str]:
        """Join the files of an append table's batches into few large ones.

        They form the next version of a table beside it, in order of batch. Readers prefer a batch's
        own folder while there is one, so the rows are the same before, during and after. The
        folders are deleted once the joined files are ``keep_for`` old, if this run wrote them;
        those left are returned."""
        path, joined = self.path(layer, schema, name), self.path(layer, schema, name + _COMPACTED)
        folders = self._batch_folders(path, batch_col)
        age = lambda: self._age(os.path.join(self._version_path(joined), "_SUCCESS"))
        if folders and (not self._versions(joined) or min(map(self._age, folders)) <= age()):
            target = self._version_path(joined, ahead=1)
            (self.read_appended(layer, schema, name, batch_col).hint("rebalance", batch_col)
                 .sortWithinPartitions(batch_col).write.parquet(target))
            self.written.add(target)
        left = self.drop_outdated(layer, schema, name + _COMPACTED, keep_for)
        if folders and age() < keep_for:
            return left + folders
        return left + self.drop_own(folders)

    def drop_compacted(self, layer: str, schema: str, name: str) -> list[str]:
        """Delete the joined files of a table whose batches all have folders of their own again."""
        joined = self.path(layer, schema, name + _COMPACTED)
        return self.drop_own([os.path.join(joined, f"{_VERSION_PREFIX}{v:08d}") for v in self._versions(joined)])

    def read_appended(self, layer: str, schema: str, name: str, batch_col: str,
                      columns: list[str] | None = None) -> DataFrame | None:
        """The table, ``columns`` first (NULL where it lacks them); None before the first append.

        Batch ids are text, also those that look like numbers."""
        path = self.append_path(layer, schema, name)
        known = self._appended_schema(path)
        if known is None:
            return None
        fields = [f for f in known.fields if f.name != batch_col] + [known[batch_col]]
        df = self.spark.read.schema(T.StructType(fields)).parquet(path)
        joined = self.read_or_none(layer, schema, name + _COMPACTED)
        if joined is not None:
            own = F.broadcast(df.select(batch_col).distinct())
            df = joined.join(own, batch_col, "left_anti").unionByName(df, allowMissingColumns=True).select(*df.columns)
        if columns:
            df = df.select(*[c if c in df.columns else F.lit(None).alias(c) for c in columns],
                           *[c for c in df.columns if c not in columns])
        return df
