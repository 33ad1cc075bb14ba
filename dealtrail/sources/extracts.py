"""Load CRM, search-ad and web analytics CSV extracts into raw warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealtrail.errors import NotFoundError
from dealtrail.functions.concurrency import run_concurrently
from dealtrail.functions.frames import union_by_name
from dealtrail.sources.csv_pieces import split_into_chunks
from dealtrail.sources.raw import CORE_TABLES, RAW_SCHEMAS, RawSource
from dealtrail.sources.specs import TableSpec
from dealtrail.sources.tables import Warehouse

# The extract format: RFC 4180 quoting, a header line, untrimmed fields and ISO dates and times.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Spark reads each multiline CSV file in a single task, so files above this size are split first.
WHOLE_FILE_BYTES = 32 * 2**20
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
# Options that don't affect record boundaries.
_VALUE_OPTIONS = {"dateFormat", "timestampNTZFormat", "nullValue", "locale"}


def get_raw_table_spec(name: str) -> TableSpec:
    """Return the spec of the raw table that stores an extract."""
    return TableSpec(f"raw_{name}", RAW_SCHEMAS[name])


def read_extract(
    spark: SparkSession, path: str, name: str, **dialect: str
) -> DataFrame:
    """Read one table's CSV files, accepting LF or CRLF and treating empty fields as null.

    A header mismatch or an unparsable value fails the job that reads the files. Values may contain
    line breaks. A large file is parsed in parallel unless it is compressed or ``dialect`` overrides
    more than value formats; such extracts should be delivered as multiple files.
    """
    strict_options = {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    options = {**CSV_DIALECT, **dialect, **strict_options}
    # With CRLF as the line separator, Spark would also rewrite it inside quoted values. Instead,
    # leave the CR in the last field, read that field as a string and parse it afterwards.
    *leading_fields, last_field = StructType.fromDDL(RAW_SCHEMAS[name])
    name_with_cr = f"{last_field.name}\r"
    header = spark.read.options(**options).csv(path).columns
    last_column_name = name_with_cr if name_with_cr in header else last_field.name
    schema = StructType([*leading_fields, StructField(last_column_name, StringType())])
    overridden_options = {
        option for option, value in dialect.items() if value != CSV_DIALECT.get(option)
    }
    read_csv = (
        _read_in_chunks if overridden_options <= _VALUE_OPTIONS else _read_whole_files
    )
    df = read_csv(spark, path, schema, options)
    last_value = F.nullif(
        F.regexp_replace(df[last_column_name], r"\r\z", ""), F.lit("")
    )
    parsed_value = F.from_csv(last_value, StructType([last_field]).toDDL(), options)[
        last_field.name
    ]
    return df.select(
        *(field.name for field in leading_fields), parsed_value.alias(last_field.name)
    )


def _read_whole_files(
    spark: SparkSession, path: str, schema: StructType, options: dict[str, str]
) -> DataFrame:
    return spark.read.schema(schema).options(**options).csv(path)


def _read_in_chunks(
    spark: SparkSession, path: str, schema: StructType, options: dict[str, str]
) -> DataFrame:
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    should_split = is_uncompressed & (F.col("_metadata.file_size") > WHOLE_FILE_BYTES)
    df = _read_whole_files(spark, path, schema, options)
    lines_df = spark.read.text(path, lineSep="\n").filter(should_split)
    if lines_df.isEmpty():
        return df
    first_chunks_path, remaining_chunks_path = split_into_chunks(lines_df)
    return union_by_name(
        [
            df.filter(~should_split),
            _read_whole_files(spark, first_chunks_path, schema, options),
            _read_whole_files(
                spark, remaining_chunks_path, schema, options | {"header": "false"}
            ),
        ]
    )


def load_extracts(
    folder: str,
    warehouse: Warehouse,
    table_names: Sequence[str] = CORE_TABLES,
    **dialect: str,
) -> RawSource:
    """Overwrite each raw table with the CSV files in ``folder/NAME``.

    If an extract fails to load, its table is left unchanged. The other tables are still loaded, and
    the error is raised afterwards. ``dialect`` overrides options in ``CSV_DIALECT``.
    """

    def load_table(name: str) -> None:
        df = read_extract(warehouse.spark, f"{folder}/{name}", name, **dialect)
        warehouse.table(get_raw_table_spec(name)).replace(df)

    run_concurrently(warehouse.spark, load_table, table_names)
    return warehouse_source(warehouse)


def warehouse_source(warehouse: Warehouse) -> RawSource:
    """Return a source that reads the raw tables written by ``load_extracts``."""

    def read_table(name: str) -> DataFrame:
        table = warehouse.table(get_raw_table_spec(name))
        if not table.exists():
            raise NotFoundError(
                f"no extract of {name} was loaded into {warehouse.root}"
            )
        return table.read()

    return read_table
