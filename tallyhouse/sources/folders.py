"""Partitioned Parquet folders on any file system that Spark supports."""

import re
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.schema import Columns, to_ddl, create_empty_df, project
from tallyhouse.operators.sizing import is_large_row_count
from tallyhouse.session import COMPRESSION, resolve_hadoop_path, temporary_setting

# Partition column values, as the strings used in the partition's folder names.
Partition = tuple[str, ...]

# A row-wise transform that derives the stored columns and leaves the partition columns unchanged.
Transform = Callable[[DataFrame], DataFrame]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under a folder that match a glob pattern, fetched from the JVM in one call."""
    fs, glob = resolve_hadoop_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(glob)
    )
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def parse_partition_path(path: str, depth: int) -> Partition:
    """Parse partition values from the last ``depth`` segments of a path."""
    return tuple(
        unquote(segment.partition("=")[2]) for segment in path.split("/")[-depth:]
    )


def partition_values_expr(columns: Sequence[str]) -> Column:
    """Return an array expression holding each row's :data:`Partition` values."""
    return F.array(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))
            for name in columns
        )
    )


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df``."""
    return {
        tuple(values)
        for (values,) in df.select(partition_values_expr(columns)).distinct().collect()
    }


def is_in_partitions(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Return a predicate for rows in the given partitions. Spark applies it through partition pruning."""
    return F.array_join(partition_values_expr(columns), "/").isin(
        ["/".join(partition) for partition in partitions]
    )


@dataclass(frozen=True)
class ParquetFolder:
    """A folder of Parquet files, optionally restricted to the partitions in ``only``.

    The schema is inferred from the files unless ``columns`` is given.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    columns: Columns | None = None
    only: Collection[Partition] | None = None

    def exists(self) -> bool:
        fs, path = resolve_hadoop_path(self.spark, self.path)
        return fs.exists(path)

    def names(self) -> list[str]:
        return list_names(self.spark, self.path)

    def size(self) -> int:
        """Return the total size of the files in bytes."""
        folders = [self.path] if self.only is None else self.partitions().values()
        resolved_paths = (resolve_hadoop_path(self.spark, folder) for folder in folders)
        return sum(
            fs.getContentSummary(path).getLength() for fs, path in resolved_paths
        )

    def partitions(self) -> dict[Partition, str]:
        """Map each partition to its folder path, without listing the files inside."""
        depth = len(self.partition_by)
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        paths = find_paths(self.spark, self.path, pattern) if depth else []
        locations = {parse_partition_path(path, depth): path for path in paths}
        return (
            locations
            if self.only is None
            else {part: locations[part] for part in self.only if part in locations}
        )

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small metadata file. Spark ignores files whose names start with an underscore."""
        (fs, temp_path), (_, path) = (
            resolve_hadoop_path(self.spark, f"{self.path}/{name}{suffix}")
            for suffix in (".draft", "")
        )
        with closing(fs.create(temp_path, True)) as stream:
            stream.write(text.encode())
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {self.path}/{name}.")

    def read_note(self, name: str) -> str:
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def read(self) -> DataFrame:
        if self.columns is None:
            return self.spark.read.parquet(self.path)
        reader = self.spark.read.schema(to_ddl(self.columns)).format("parquet")
        if self.only is None or not self.partition_by:
            df = reader.load(self.path)
        elif paths := list(self.partitions().values()):
            df = reader.load(paths, basePath=self.path)
        else:
            return create_empty_df(self.spark, self.columns)
        # Restore the declared column order, since Spark moves partition columns to the end.
        return df if df.columns == list(self.columns) else project(df, self.columns)

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with the declared schema if the folder does not exist."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.columns)
        )

    def overwrite(self, df: DataFrame, *, balance: bool = True) -> None:
        """Overwrite all data. Use ``balance=False`` to skip a shuffle if ``df`` is already clustered by partition."""
        self._write(
            self._balanced(df) if balance else df,
            "overwrite",
            {"partitionOverwriteMode": "static"},
        )

    def overwrite_partitions(self, df: DataFrame, *, balance: bool = True) -> None:
        """Overwrite the partitions present in ``df``, once all the new files are complete.

        Use ``balance=False`` to skip a shuffle if all rows belong to one partition.
        """
        self._write(
            self._balanced(df) if balance else df,
            "overwrite",
            {"partitionOverwriteMode": "dynamic"},
        )

    def append(self, df: DataFrame, transform: Transform | None = None) -> None:
        """Append rows. ``transform`` is applied last, so the columns it derives are neither shuffled nor sorted."""
        df = self._balanced(df)
        if transform:
            df = transform(
                df.sortWithinPartitions(*self.partition_by) if self.partition_by else df
            )
        # All jobs stage their files under attempt 0 by default, so a commit would also publish files left
        # by a killed application. A random attempt ID isolates this write.
        self._write(
            df, "append", {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], transform: Transform | None = None
    ) -> Collection[Partition]:
        """Append only rows with new keys, so retrying an interrupted or completed append is idempotent.

        ``df`` is evaluated more than once, so materialize it first if it is expensive. Returns its partitions.
        """
        if not self.exists():
            self.append(df, transform)
            return self.partitions().keys()
        affected_partitions, new_df = self._compare(df, keys)
        if affected_partitions:
            self.append(new_df, transform)
        return affected_partitions

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not stored yet. A key must always map to the same partition.

        The scan is limited to the partitions in ``df`` and to its range of the first key column, so the cost
        scales with the size of the increment rather than the size of the table.
        """
        return self._compare(df, keys)[1]

    def _compare(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[set[Partition], DataFrame]:
        partition_values, min_key, max_key, row_count = df.agg(
            F.collect_set(partition_values_expr(self.partition_by)),
            F.min(keys[0]),
            F.max(keys[0]),
            F.count("*"),
        ).first()
        affected = set(map(tuple, partition_values))

        def drop_stored_keys(
            candidate_df: DataFrame, partitions: Collection[Partition]
        ) -> DataFrame:
            stored_df = (
                replace(self, only=partitions)
                .read_or_empty()
                .filter(F.col(keys[0]).between(min_key, max_key))
            )
            return lookup(candidate_df, stored_df.select(*keys), keys, "left_anti")

        def filter_partitions(partitions: Collection[Partition]) -> DataFrame:
            return df.filter(is_in_partitions(self.partition_by, partitions))

        if not self.partition_by or not is_large_row_count(row_count):
            return affected, drop_stored_keys(df, affected)
        # Use the keys alone to find partitions that are all new or all stored. Anti-join full rows only for the rest.
        existing = replace(self, only=affected).partitions().keys()
        input_counts = self._sizes(filter_partitions(existing))
        new_counts = self._sizes(
            drop_stored_keys(filter_partitions(existing), existing)
        )
        partially_new = {
            partition
            for partition, count in new_counts.items()
            if count < input_counts[partition]
        }
        fully_new = (affected - existing) | (new_counts.keys() - partially_new)
        return affected, filter_partitions(fully_new).unionByName(
            drop_stored_keys(filter_partitions(partially_new), partially_new)
        )

    def _sizes(self, df: DataFrame) -> dict[Partition, int]:
        counts = df.groupBy(*self.partition_by).agg(F.count("*").alias("_rows"))
        return {
            tuple(values): count
            for values, count in counts.select(
                partition_values_expr(self.partition_by), "_rows"
            ).collect()
        }

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition is written as one file and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, mode: str, options: Mapping[str, object]) -> None:
        writer = (
            df.write.format("parquet")
            .mode(mode)
            .options(compression=COMPRESSION, **options)
        )
        if not self.partition_by:
            writer.save(self.path)
            return
        # A small write to hundreds of partitions is dominated by opening files, so prevent AQE from
        # coalescing it into a single task.
        with temporary_setting(df.sparkSession, _MIN_PARTITION_SIZE_KEY, "16k"):
            writer.partitionBy(*self.partition_by).save(self.path)
