"""Reading the landed input tables of a release with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<folder>/<name>.parquet`` with its declared schema.

    The declared schema doubles as a projection: Parquet's nested schema pruning then reads only
    the leaf columns a plan references.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Landing:
    """Lazy handles on the landed input tables of one release folder."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def arm_config(self) -> DataFrame:
        return self._read("arm_config")

    @property
    def arm_docs(self) -> DataFrame:
        return self._read("arm_docs")

    @property
    def enrolment_records(self) -> DataFrame:
        return self._read("enrolment_records")

    @property
    def patient_docs(self) -> DataFrame:
        return self._read("patient_docs")

    @property
    def assignment_docs(self) -> DataFrame:
        return self._read("assignment_docs")

    @property
    def id_mapping(self) -> DataFrame:
        return self._read("id_mapping")

    @property
    def seq_files(self) -> DataFrame:
        return self._read("seq_files")

    @property
    def published_files(self) -> DataFrame:
        return self._read("published_files")
