"""Externally managed tables: files, catalog tables and any source with a Spark connector."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tieout.sources.schemas import MONETARY_TABLES, TableSchema

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_STRING_TYPES = (StringType, CharType, VarcharType)
_JDBC_PARTITION_OPTIONS = (
    "partitionColumn",
    "lowerBound",
    "upperBound",
    "numPartitions",
)
_MISSING_SOURCE_ERRORS = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
)

# These options make text formats preserve whitespace, quotes, line breaks and microseconds, and fail on
# malformed records. An explicit nullValue lets the CSV reader distinguish "" from null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_FORMAT_OPTIONS,
    "json": _TIMESTAMP_FORMAT_OPTIONS,
}
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {
        "multiLine": "true",
        "nullValue": r"\N",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


@dataclass(frozen=True)
class ExternalTable:
    """The location, format and column mapping of an external table.

    Attributes:
        path: The file or folder, for file formats.
        format: Any Spark data source, such as ``parquet``, ``orc``, ``csv``, ``json`` or ``jdbc``.
        table: A catalog table to use in place of ``path``.
        options: Passed to the data source. For ``jdbc``, set ``url`` and ``dbtable``; monetary tables also
            require ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``. For ``csv``
            without embedded line breaks, ``multiLine = false`` makes files splittable across tasks.
        columns: Mapping from declared to source column names, where they differ.
        without: Optional columns that are absent from the source. They are read as null.
    """

    path: str | None = None
    format: str = "parquet"
    table: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    without: Collection[str] = ()

    def read(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Read the table and conform it to the declared column names and types.

        Text formats have no types to validate up front, so a value that cannot be cast fails the job at
        runtime with an error that names the column.

        Raises:
            SchemaError: Columns are missing or have incompatible types. The message lists all of them.
            ValueError: A monetary JDBC table lacks partition options and would be read by a single task.
        """
        if self.format == "jdbc" and any(
            schema == monetary_schema for monetary_schema, _, _ in MONETARY_TABLES
        ):
            option_names = {name.lower() for name in self.options}
            if missing := [
                name
                for name in _JDBC_PARTITION_OPTIONS
                if name.lower() not in option_names
            ]:
                raise ValueError(
                    f"{schema.name}: one task would read the whole table without {', '.join(missing)}"
                )
        return self._conform(self._open(spark, schema), schema)

    def read_or_empty(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if no append has created the table yet."""
        try:
            return self.read(spark, schema)
        except AnalysisException as error:
            if error.getCondition() not in _MISSING_SOURCE_ERRORS:
                raise
        except Py4JJavaError as error:
            # Databases report a missing table with SQLSTATE class 42, or the legacy class S0.
            has_sql_state = self.format == "jdbc" and "getSQLState" in dir(
                error.java_exception
            )
            if not (
                has_sql_state
                and (error.java_exception.getSQLState() or "").startswith(("42", "S0"))
            ):
                raise
        return spark.read.schema(schema.struct).parquet()

    def read_stream(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Read the table as a stream of appended rows. Existing files are validated as in :meth:`read`."""
        reader = spark.readStream.format(self.format).options(
            **self._options(_READ_OPTIONS)
        )
        if self.table:
            return self._conform(reader.table(self.table), schema)
        try:
            source_schema = self._open(spark, schema).schema
        except AnalysisException as error:
            if error.getCondition() not in _MISSING_SOURCE_ERRORS:
                raise
            source_schema = self._stored_struct(schema)
        return self._conform(reader.schema(source_schema).load(self.path), schema)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        writer = (
            df.withColumnsRenamed(dict(self.columns))
            .write.format(self.format)
            .mode("append")
        )
        writer = writer.options(**self._options(_WRITE_OPTIONS))
        if self.table:
            writer.saveAsTable(self.table)
        else:
            writer.save(self.path)

    def _options(self, defaults: Mapping[str, Mapping[str, str]]) -> dict[str, str]:
        return {**defaults.get(self.format, {}), **self.options}

    def _stored_name(self, column: StructField) -> str:
        return self.columns.get(column.name, column.name)

    def _expected(self, schema: TableSchema) -> list[StructField]:
        return [
            c
            for c in schema.struct
            if not (c.name in self.without and c.name in schema.optional)
        ]

    def _stored_struct(self, schema: TableSchema) -> StructType:
        raw_type = StringType() if self.format in _READ_OPTIONS else None
        return StructType(
            [
                StructField(self._stored_name(c), raw_type or c.dataType)
                for c in self._expected(schema)
            ]
        )

    def _open(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Load the raw table with the columns that are present in the source."""
        reader = spark.read.format(self.format).options(**self._options(_READ_OPTIONS))
        if self.table:
            return reader.table(self.table)
        if self.format != "json":
            return reader.load(self.path)
        # The first record usually has every column. Only an all-null column needs a full scan to confirm it exists.
        raw_df = spark.read.options(**self._options(_READ_OPTIONS)).json(
            self.path, self._stored_struct(schema)
        )
        first_row = raw_df.first()
        null_columns = [
            name for name in raw_df.columns if first_row and first_row[name] is None
        ]
        null_columns = [
            name
            for name in null_columns
            if raw_df.filter(f"`{name}` IS NOT NULL").isEmpty()
        ]
        return (
            raw_df.drop(*set(null_columns) - set(reader.load(self.path).columns))
            if null_columns
            else raw_df
        )

    def _conform(self, raw_df: DataFrame, schema: TableSchema) -> DataFrame:
        source_types = {
            column.name.lower(): column.dataType for column in raw_df.schema
        }
        exprs = dict.fromkeys(schema.struct.names, "NULL")
        errors = []
        for column in self._expected(schema):
            name = self._stored_name(column)
            target_type = column.dataType.simpleString()
            source_type = source_types.get(name.lower())
            expr = f"`{name}`"
            if source_type is None:
                errors.append(f"column {name} is missing")
            elif self.format in _READ_OPTIONS and isinstance(
                source_type, _STRING_TYPES
            ):
                message = f"concat('{schema.name}: column {column.name} holds ', {expr}, ', not {target_type}')"
                expr = f"if({expr} IS NULL, NULL, coalesce(try_cast({expr} AS {target_type}), raise_error({message})))"
            elif not _is_compatible_type(source_type, column.dataType):
                errors.append(
                    f"column {name} is {source_type.simpleString()}, not {target_type}"
                )
            exprs[column.name] = expr
        if errors:
            raise SchemaError(f"{schema.name}: {'; '.join(errors)}")
        casts = [
            f"CAST({exprs[c.name]} AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema.struct
        ]
        return raw_df.selectExpr(*casts)


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(target_type, IntegralType):
        return isinstance(source_type, IntegralType) or (
            isinstance(source_type, DecimalType) and source_type.scale == 0
        )
    for type_family in (NumericType, _TEMPORAL_TYPES, _STRING_TYPES):
        if isinstance(target_type, type_family):
            return isinstance(source_type, type_family)
    return source_type == target_type
