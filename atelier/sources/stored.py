"""Tables that a job writes itself: reads that know "not written yet", and runs that count once finished.

A folder of runs holds one sub-folder per run and a record for each run that finished.  Readers see only
finished runs, so a job that stops between two writes leaves nothing half done behind.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at a path, or None if nothing was ever written there; any other failed read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_run() -> str:
    return f"run-{uuid.uuid4().hex}"


def finish_run(spark: SparkSession, folder: str, run: str) -> None:
    """Record that everything of a run is written; from now on readers see it."""
    number = 1 + len(finished_runs(spark, folder))
    spark.createDataFrame([(number, run)], "number long, run string").coalesce(1).write.mode("append").parquet(f"{folder}/finished")


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """The names of the finished runs, oldest first."""
    runs = stored(spark, f"{folder}/finished")
    return [] if runs is None else [row["run"] for row in runs.orderBy("number", "run").collect()]


def of_all_runs(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """The rows that all finished runs wrote to a table, or None before the first."""
    runs = finished_runs(spark, folder)
    return spark.read.parquet(*[f"{folder}/{run}/{table}" for run in runs]) if runs else None


def of_last_run(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table as the last finished run wrote it."""
    return spark.read.parquet(f"{folder}/{finished_runs(spark, folder)[-1]}/{table}")


def written_to(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new path and return them as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_run(folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables as one finished run of a folder and return them as read back."""
    run = new_run()
    saved = {name: written_to(df, f"{folder}/{run}/{name}") for name, df in tables.items()}
    finish_run(next(iter(tables.values())).sparkSession, folder, run)
    return saved
