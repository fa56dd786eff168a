"""Loading the source tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retrospect.sources.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of one source table under a folder of ``<name>.parquet`` tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    The declared schema (not inference) keeps ids as text and times typed, so
    cutoff predicates are typed comparisons that reach the Parquet scan.
    """
    schema = SOURCE_SCHEMAS[name]
    # Tables partitioned by a column have it last.
    return spark.read.schema(schema).parquet(table_path(source_dir, name)).select(*schema.names)


@dataclass(frozen=True)
class Sources:
    """The seven source DataFrames of one school system."""

    students: DataFrame
    registrations: DataFrame
    refunds: DataFrame
    classes: DataFrame
    sessions: DataFrame
    teachers: DataFrame
    tutors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(**{name: read_table(spark, source_dir, name) for name in SOURCE_SCHEMAS})

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Sources":
        """Build from DataFrames already in hand (tests, streams, restricted slices)."""
        return cls(**{name: frames[name] for name in SOURCE_SCHEMAS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_SCHEMAS}

    def replace(self, **frames: DataFrame) -> "Sources":
        merged = self.as_dict()
        merged.update(frames)
        return Sources(**merged)
