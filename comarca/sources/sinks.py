"""Output writers. Each output has its own folder, which is fully overwritten on every write."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from comarca.folders import Folder
from comarca.sources.csv_files import scan_csv
from comarca.sources.publication import (
    NO_SUCCESS_MARKER_OPTIONS,
    publishing,
    resolve_readable_path,
)

_LINE_END = "\r\n"
_SPECIAL_CHARACTERS = '",\r\n'
_UNQUOTED_TYPES = ("int", "bigint", "double", "boolean", "date")
_RENAME_THREADS = 16


class _LineFeedInValueError(Exception):
    """A value contains an LF, which Spark's CSV writer turns into CRLF when line endings are CRLF."""


def sink_csv(df: DataFrame, path: str) -> None:
    """Publish UTF-8 CSV with CRLF line endings and minimal quoting, preserving row order.

    Every ``part-*.csv`` has a header. Nulls are written as empty fields and empty strings as
    ``""``. Values are preserved exactly, which requires a second write if any contains a line feed.
    """
    try:
        with publishing(df.sparkSession, path) as staging_path:
            _write_records(df, staging_path)
    except _LineFeedInValueError:
        with publishing(df.sparkSession, path) as staging_path:
            _write_multiline_records(df, staging_path)


def read_csv_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back exactly what :func:`sink_csv` last published, even if a later write was killed."""
    readable_path = resolve_readable_path(spark, path)
    # Any non-empty nullValue makes Spark distinguish an empty field from a quoted "".
    return scan_csv(
        spark, readable_path, schema, lineSep=_LINE_END, nullValue="\0null\0"
    )


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Publish a Parquet table."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            staging_path, "append", list(partition_by)
        )


def sink_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a Parquet table and read it back."""
    sink_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(validated_df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Write ``columns`` and ``reason`` of rejected rows to ``path`` and return the valid rows."""
    is_rejected = col("reason").isNotNull()
    sink_parquet(validated_df.where(is_rejected).select(*columns, "reason"), path)
    return validated_df.where(~is_rejected).drop("reason")


def _write_records(df: DataFrame, path: str) -> None:
    renamed_df = _with_positional_column_names(df)
    observation = Observation()
    line_feed_checks = (
        col(name).contains("\n")
        for name, dtype in renamed_df.dtypes
        if dtype == "string"
    )
    observed_df = renamed_df.observe(
        observation, count_if(reduce(or_, line_feed_checks, lit(False))).alias("rows")
    )
    observed_df.toDF(*df.columns).write.options(**NO_SUCCESS_MARKER_OPTIONS).csv(
        path,
        "append",
        header=True,
        escape='"',
        lineSep=_LINE_END,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if observation.get["rows"]:
        raise _LineFeedInValueError


def _write_multiline_records(df: DataFrame, path: str) -> None:
    """Write CSV records with Spark's text writer, then rename the part files to ``.csv``."""
    header = ",".join(map(_format_header_field, df.columns)) + _LINE_END
    renamed_df = _with_positional_column_names(df)
    line = concat_ws(",", *(_format_csv_field(*column) for column in renamed_df.dtypes))
    # Prepend the header to each partition's first row. Without the explode, Spark would assign row
    # IDs for a local relation at planning time, before the rows are split into partitions.
    records = renamed_df.select(explode(array(line)).alias("line"))
    is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
    lines = records.select(
        concat(when(is_first_in_partition, header).otherwise(""), "line")
    )
    lines.write.save(
        path,
        "text",
        "append",
        lineSep=_LINE_END,
        maxRecordsPerFile=0,
        **NO_SUCCESS_MARKER_OPTIONS,
    )

    folder = Folder(df.sparkSession, path)

    def finalize_part_file(name: str, size: int) -> None:
        # Spark writes the first part file even when that partition has no rows.
        if size == 0:
            folder.write(name, header)
        folder.rename(name, name.removesuffix(".txt") + ".csv")

    part_sizes = folder.sizes("part-*")
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(finalize_part_file, part_sizes, part_sizes.values()))


def _with_positional_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"value_{index}" for index in range(len(df.columns))))


def _format_csv_field(column: str, dtype: str) -> Column:
    text = col(column).cast("string")
    quote = lit('"')
    if dtype in _UNQUOTED_TYPES:
        return coalesce(text, lit(""))
    needs_quotes = reduce(or_, map(text.contains, _SPECIAL_CHARACTERS), text == "")
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.isNull(), "").when(needs_quotes, quoted).otherwise(text)


def _format_header_field(name: str) -> str:
    return (
        '"' + name.replace('"', '""') + '"'
        if set(name) & set(_SPECIAL_CHARACTERS)
        else name
    )
