"""Parse source XLSX workbooks on the executors."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comarca.sources.schemas import raw_schema
from comarca.sources.xlsx import READ_ERRORS, iter_first_sheet_rows

_BATCH_ROWS = 10_000

ColumnSpec = Mapping[str, str] | Sequence[str]


def decode_workbooks(
    files: DataFrame, columns: ColumnSpec, skip_rows: int
) -> DataFrame:
    """Parse workbooks (``file_name``, ``content``) into numbered rows of string columns.

    Reads the first sheet, skipping ``skip_rows`` title rows. If ``columns`` maps names to headers,
    the next row is the header; a list of names is matched by position, starting at column A.
    An unreadable workbook produces a single row with a rejection ``reason``.
    """
    schema = StructType.fromDDL(f"{raw_schema(columns)}, reason string")
    arrow_schema = to_arrow_schema(schema)

    def to_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    def decode_file(file_name: str, content: bytes) -> list[pa.RecordBatch]:
        # Buffer the whole sheet so that a file that fails midway emits no partial data.
        try:
            rows = (
                (file_name, *row, None)
                for row in _iter_data_rows(content, columns, skip_rows)
            )
            return [to_batch(chunk) for chunk in batched(rows, _BATCH_ROWS)]
        except READ_ERRORS as error:
            reason = f"unreadable workbook: {type(error).__name__}: {error}"
            return [to_batch([(file_name, None, *[None] * len(columns), reason)])]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                yield from decode_file(file_name.as_py(), content.as_py())

    return files.select("file_name", "content").mapInArrow(decode_partition, schema)


def _iter_data_rows(
    content: bytes, columns: ColumnSpec, skip_rows: int
) -> Iterator[tuple]:
    has_header = isinstance(columns, Mapping)
    positions = [None] * len(columns) if has_header else range(len(columns))
    for row_no, values in iter_first_sheet_rows(content):
        if row_no <= skip_rows or not values:
            continue
        if has_header and row_no == skip_rows + 1:
            first_index_by_header = {
                values[index]: index for index in sorted(values, reverse=True)
            }
            positions = [
                first_index_by_header.get(header) for header in columns.values()
            ]
        elif has_header or min(values) < len(columns):
            yield row_no, *map(values.get, positions)
