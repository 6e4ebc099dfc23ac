"""Read and write Parquet tables on any file system that Spark supports.

Each job receives a folder and stores its tables under fixed names inside it, so overwriting a table
never affects anything else in that folder.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.session import concurrently


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def path_depth(spark: SparkSession, path: str) -> int:
    """Return a folder's depth below the file system root. For a file, return the depth of its parent folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth() - (
        not file_system.isDirectory(hadoop_path)
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(
        _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="kerbline-"))
    )
    return sc.getCheckpointDir()


def _register_exit_cleanup(spark: SparkSession, temp_folder: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
    file_system.deleteOnExit(hadoop_path)
    return temp_folder


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under spark.checkpoint.dir that is deleted when the application exits."""
    return _register_exit_cleanup(
        spark,
        make_folder(
            spark, f"{_get_checkpoint_root(spark)}/kerbline-{label}-{uuid.uuid4().hex}"
        ),
    )


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder and delete it when the context exits."""
    path = create_temp_folder(spark, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse as a Parquet table on shared storage, so it survives executor loss."""
    path = f"{create_temp_folder(rows.sparkSession, 'rows')}/rows"
    # Dictionary encoding doubles the write time for computed readings, and this table is read only a few times.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _build_writer(
    rows: DataFrame,
    mode: str,
    partition_by: Sequence[str],
    dynamic_overwrite: bool = False,
    plain: bool = False,
) -> DataFrameWriter:
    options = {
        "compression": "snappy",
        "partitionOverwriteMode": "dynamic" if dynamic_overwrite else "static",
    }
    if plain:
        options["parquet.enable.dictionary"] = "false"
    return rows.write.mode(mode).options(**options).partitionBy(*partition_by)


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    plain: bool = False,
) -> int:
    """Write the table `name` in `folder` and return the number of rows written.

    `plain` disables Parquet dictionary encoding, which is slow for small files and computed readings.
    """
    observation = Observation()
    rows = rows.observe(observation, F.expr("count(*) AS row_count"))
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    _build_writer(rows, mode, partition_by, keep_other_partitions, plain).parquet(
        f"{folder}/{name}"
    )
    return observation.get["row_count"]


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, int]:
    """Overwrite several tables concurrently and return their row counts."""
    spark = next(iter(tables.values())).sparkSession
    return concurrently(
        spark,
        {
            name: partial(write_table, rows, folder, name)
            for name, rows in tables.items()
        },
    )


def publish(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    plain: bool = False,
) -> DataFrame:
    """Overwrite a table and read it back. See `write_table` for `plain`."""
    _build_writer(rows, "overwrite", partition_by, plain=plain).parquet(
        f"{folder}/{name}"
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(f"{folder}/{name}")
        .select(*rows.columns)
    )


def write_and_reload_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return concurrently(
        spark,
        {name: partial(publish, rows, folder, name) for name, rows in tables.items()},
    )


def write_settings(
    spark: SparkSession, settings: Mapping, folder: str, name: str
) -> None:
    """Overwrite a small JSON document, such as a model's fitted parameters."""
    for file_name, content in (
        ("settings.json", json.dumps(settings, default=str)),
        ("_SUCCESS", ""),
    ):
        file_system, hadoop_path = _resolve_hadoop_path(
            spark, f"{folder}/{name}/{file_name}"
        )
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(content.encode())


def read_settings(spark: SparkSession, folder: str, name: str) -> dict:
    if not exists(spark, f"{folder}/{name}/_SUCCESS"):
        raise FileNotFoundError(f"No saved {name} in {folder}")
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/{name}/settings.json"
    )
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch, with one `batch_id=` folder per batch.

    Writes are idempotent: a batch retried after an interruption overwrites its own partition.
    Batch IDs are consecutive and start at 0.
    """

    spark: SparkSession
    path: str

    def write(
        self, rows: DataFrame, batch_id: int, **write_options: Sequence[str] | bool
    ) -> int:
        return write_table(rows, self.path, f"batch_id={batch_id}", **write_options)

    def latest(self) -> int:
        """Return the last fully written batch ID, or -1. Uses exponential search instead of a directory listing."""

        def is_missing(batch_id: int) -> bool:
            return not exists(self.spark, f"{self.path}/batch_id={batch_id}/_SUCCESS")

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_missing) - 1

    def write_note(self, metadata: Mapping, batch_id: int) -> None:
        """Write a batch as a small JSON metadata document instead of rows."""
        write_settings(self.spark, metadata, self.path, f"batch_id={batch_id}")

    def note(self, batch_id: int) -> dict:
        """Return a batch's JSON metadata, or an empty dict for batch ID -1."""
        return (
            read_settings(self.spark, self.path, f"batch_id={batch_id}")
            if batch_id >= 0
            else {}
        )

    def read(
        self, schema: StructType | str | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read all rows with their batch_id, or a single batch. The schema is inferred if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if schema and not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).withColumn(
                "batch_id", F.lit(0)
            )
        return reader.parquet(
            self.path if batch_id is None else f"{self.path}/batch_id={batch_id}"
        )

    def read_some(self, batch_ids: Iterable[int]) -> DataFrame | None:
        """Read the given batches, or return None if `batch_ids` is empty."""
        batch_paths = [f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids]
        return self.spark.read.parquet(*batch_paths) if batch_paths else None
