"""Strict loading of source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import LOOKUP_SCHEMAS, RECORD_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's column types differ from the declared schema."""


def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    stored = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        dtype = stored.get(f.name.lower())
        if dtype is None:
            problems.append(f"{f.name}: missing")
        elif dtype != f.dataType:
            problems.append(f"{f.name}: stored {dtype.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None,
                 strict: bool = True) -> DataFrame:
    """Read ``base_dir/name.parquet`` with its declared schema.

    With ``strict`` the stored schema (from the file footers, no data scan) is compared with
    the declaration, so a type change upstream fails loudly instead of producing NULLs; the
    same read is then used, so the folder is listed once. Without it the declared schema is
    imposed on the read.
    """
    declared = schema or SCHEMAS[name]
    path = _table_path(base_dir, name)
    if not strict:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*[F.col(f.name) for f in declared.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared shape of an optional lookup."""
    return spark.createDataFrame([], LOOKUP_SCHEMAS[name])


def load_records(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """The records of one kind from the table that holds it; none if there is no such table."""
    name = next(table for table, kinds in RECORD_TABLES.items() if kind in kinds)
    try:
        df = spark.read.parquet(_table_path(base_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, kind)
    declared = LOOKUP_SCHEMAS[kind]
    check_schema(df.schema, declared, kind)
    return df.filter(F.col("record") == kind).select(*[F.col(f.name) for f in declared.fields])


def load_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read catalog table ``database.name`` (for example one bucketed by its join key),
    checked against the declared schema."""
    df = spark.table(f"{database}.{name}")
    check_schema(df.schema, SCHEMAS[name], name)
    return df.select(*[F.col(f.name) for f in SCHEMAS[name].fields])


@dataclass
class SourceTables:
    """Lazy access to the source tables under one folder (or, with ``catalog``, in one
    catalog database, where a table missing from the database is read from the folder);
    each table is read once."""

    spark: SparkSession
    base_dir: str
    lookups: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict)
    catalog: str | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if self.catalog and self.spark.catalog.tableExists(f"{self.catalog}.{name}"):
                self._cache[name] = load_catalog_table(self.spark, self.catalog, name)
            else:
                self._cache[name] = load_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def lookup(self, name: str) -> DataFrame:
        """The records of one kind: those supplied, else those of the source tables."""
        if name not in self.lookups:
            self.lookups[name] = load_records(self.spark, self.base_dir, name)
        return self.lookups[name]


def read_feed_stream(spark: SparkSession, feed_path: str, name: str, max_files_per_trigger: int | None = None):
    """Read a folder (or glob) of Parquet feed files as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path)


def feed_glob(base_dir: str, name: str) -> str:
    """A glob that matches exactly the one Parquet file of ``name`` in ``base_dir``.

    The file stream source needs a folder or a glob; the bracket keeps the pattern literal.
    """
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
