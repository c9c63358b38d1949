"""Parquet reads with an explicit schema, plus the input and schema validation that Spark omits.

Given a schema, Spark reads an empty folder as zero rows and a renamed column as nulls. Either would
silently propagate to tables and reports, so external inputs are validated before they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from enum import StrEnum
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.errors import MissingInputError, SchemaDriftError
from orderlake.session import run_concurrently
from orderlake.sources import files

MAX_DRIVER_FILES = 64

_UNOPENED = "unopened"
_MAX_CONCURRENT_FOOTER_READS = 16


class InputState(StrEnum):
    OK = "OK"
    EMPTY = "EMPTY"
    MISSING = "MISSING"


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_with_schema(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Recursively read all data files under `paths`, without partition discovery."""
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def input_state(spark: SparkSession, path: str) -> InputState:
    """Classify `path` by whether it exists and has data files. A data file with zero rows is a valid input."""
    if not files.exists(spark, path):
        return InputState.MISSING
    return (
        InputState.OK if any(files.iter_data_files(spark, path)) else InputState.EMPTY
    )


def require_inputs(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise `MissingInputError` listing every path that is missing or has no data files."""
    states = {path: input_state(spark, path) for path in paths}
    invalid_inputs = {
        path: state for path, state in states.items() if state is not InputState.OK
    }
    if invalid_inputs:
        raise MissingInputError(invalid_inputs)


def require_columns(location: str, actual: StructType, declared: StructType) -> None:
    """Raise `SchemaDriftError` listing missing columns and type mismatches. Order and extra columns are ignored."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    mismatches = {}
    for field in declared:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            mismatches[field.name] = "is missing"
        elif actual_type != field.dataType:
            mismatches[field.name] = (
                f"is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if mismatches:
        raise SchemaDriftError(location, mismatches)


def _make_footer_checker(declared: StructType) -> Callable[[str], str | None]:
    """Build a footer check that returns None if the declared columns match exactly, or else a schema fingerprint.

    Arrow lacks the session's filesystem config and credentials. Files that it cannot open return `_UNOPENED`.
    """
    expected_fields = {
        (field.name, str(field.type)) for field in to_arrow_schema(declared)
    }

    def check_footer(file: str) -> str | None:
        try:
            schema = pq.read_schema(
                file.removeprefix("file:").replace("s3a://", "s3://", 1)
            )
        except (OSError, pa.ArrowException):
            return _UNOPENED
        actual_fields = {(field.name, str(field.type)) for field in schema}
        return None if expected_fields <= actual_fields else repr(sorted(actual_fields))

    return check_footer


def _validate_suspect_files(
    spark: SparkSession, suspects: Iterable[tuple[str, str]], declared: StructType
) -> None:
    """Validate one file per distinct schema with Spark, falling back to Hadoop for footers Arrow could not open."""
    remaining, validated = iter(suspects), set()
    while fingerprints := dict(
        islice(remaining, MAX_DRIVER_FILES * _MAX_CONCURRENT_FOOTER_READS)
    ):
        unopened_files = [
            file
            for file, fingerprint in fingerprints.items()
            if fingerprint == _UNOPENED
        ]
        footer_reads = [
            partial(files.parquet_layout, spark, file) for file in unopened_files
        ]
        fingerprints.update(
            zip(
                unopened_files,
                run_concurrently(spark, footer_reads, _MAX_CONCURRENT_FOOTER_READS),
            )
        )
        for file, fingerprint in fingerprints.items():
            if fingerprint not in validated:
                require_columns(file, spark.read.parquet(file).schema, declared)
                validated.add(fingerprint)


def has_many_files(spark: SparkSession, path: str) -> bool:
    return any(islice(files.iter_data_files(spark, path), MAX_DRIVER_FILES, None))


def list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI (`path`), size and modification time of every data file under a path."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def require_listed_schemas(listing: DataFrame, declared: StructType) -> None:
    """Like `require_schema`, for the file URIs in the `path` column of `listing`. Footers are read on the executors."""
    check_footer = _make_footer_checker(declared)

    def find_suspect_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [check_footer(file) for file in batch["path"].to_pylist()]
            yield batch.append_column(
                "layout", pa.array(fingerprints, pa.string())
            ).drop_null()

    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    suspect_df = listing.select(decoded_path.alias("path")).mapInArrow(
        find_suspect_files, "path string, layout string"
    )
    _validate_suspect_files(
        listing.sparkSession, suspect_df.hint("rebalance").toLocalIterator(), declared
    )


def require_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Validate that every file under `path` has the declared columns and types.

    Schema inference samples a single file and schema merging takes the union of all files, so neither
    detects a column that is missing from only some. Every footer is therefore read, on any filesystem,
    and an unreadable footer is an error.
    """
    paths = list(islice(files.iter_data_files(spark, path), MAX_DRIVER_FILES + 1))
    if len(paths) > MAX_DRIVER_FILES:
        require_listed_schemas(list_file_metadata(spark, path), declared)
    else:
        check_footer = _make_footer_checker(declared)
        _validate_suspect_files(
            spark,
            ((file, result) for file in paths if (result := check_footer(file))),
            declared,
        )


def read_validated(spark: SparkSession, declared: StructType, path: str) -> DataFrame:
    """Like `read_with_schema`, but raise if the input is missing, has no data files or shows schema drift."""
    require_inputs(spark, [path])
    require_schema(spark, path, declared)
    return read_with_schema(spark, declared, path)
