"""Read input tables from a data folder and build small DataFrames from literals."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comarca.folders import Folder
from comarca.sources.csv_files import scan_csv
from comarca.sources.schemas import TABLE_SCHEMAS

MANUALLY_MAINTAINED_TABLES = (
    "centre_patches",
    "department_aliases",
    "province_aliases",
    "extra_departments",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its fixed schema; manually maintained tables may be CSV."""
    schema = TABLE_SCHEMAS[name]
    if name in MANUALLY_MAINTAINED_TABLES and Folder(spark, data_dir).has(
        f"{name}.csv"
    ):
        return scan_csv(spark, f"{data_dir}/{name}.csv", schema).fillna("")
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows as a local relation, which needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def build_dimension(spark: SparkSession, labels: Sequence[str], name: str) -> DataFrame:
    """Build a dimension table with a 1-based ``<name>_id`` key and a ``<name>`` label column."""
    return create_literal_df(
        spark, list(enumerate(labels, start=1)), f"{name}_id bigint, {name} string"
    )
