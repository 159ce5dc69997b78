"""Versioned model store, updated incrementally from the manually maintained lists.

    0/grounds/*    the raw columns that the lists apply to
    0/tables/*     the eight model tables with no lists applied
    3/lists/*      the lists applied in version 3
    3/tables/*     the rows added and removed in version 3, for each table that changed

Each version is one atomically published folder, so an interrupted update leaves the previous
version in effect.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from comarca.concurrency import run_concurrently
from comarca.operators.deltas import apply_deltas, compute_delta
from comarca.plans.cleaning.registers import Registers
from comarca.plans.corrections.effects import (
    AFFECTED_TABLES,
    Correction,
    CorrectionInputs,
    get_correction_inputs,
)
from comarca.plans.ingest.deliveries import FILE_KINDS
from comarca.plans.model.models import MODEL_SCHEMAS, DerivedModel, StoredModel
from comarca.sources.publication import COMPLETE_MARKER, claim_folder, publishing
from comarca.sources.schemas import TABLE_SCHEMAS
from comarca.sources.tables import create_literal_df
from comarca.storage import materialize

_MARKER_FILE = "_COMARCA_CORRECTED_MODEL"


class CorrectedModel:
    """A versioned model in which each version equals a full rebuild with that version's lists.

    Centre and census area ids are stable. Manually listed departments are numbered after the census
    areas in list order, so removing one shifts the ids of those after it. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = claim_folder(spark, path, _MARKER_FILE)

    def initialise(self, registers: Registers) -> None:
        """Write version 0 from the three raw tables, unless it exists. No lists are read."""
        if self.versions():
            return
        raw_tables = {name: registers.table(name) for name in FILE_KINDS}
        model = DerivedModel(
            Registers.empty(self._spark).replacing(**raw_tables), whole=True
        )
        tables = zip(MODEL_SCHEMAS, model.tables(*MODEL_SCHEMAS))
        initial_deltas = {
            name: df.withColumn("copies", lit(1).cast("bigint")) for name, df in tables
        }
        self._commit(
            0, tables=initial_deltas, grounds=get_correction_inputs(model)._asdict()
        )

    def update(self, **lists: DataFrame) -> int:
        """Replace the named lists in full and return the version that contains them.

        Entries may be added, changed or removed; omitted lists are left unchanged. Nothing is
        written if all the given lists have already been applied.
        """
        if unknown_lists := lists.keys() - AFFECTED_TABLES.keys():
            raise ValueError(
                f"There is no list {min(unknown_lists)!r}; they are {', '.join(AFFECTED_TABLES)}."
            )
        version = max(self.versions())
        old_lists = self.lists()
        new_lists, changed_lists = {}, []
        for name, df in lists.items():
            # Read each list once, so the stored and applied copies match even if it is edited.
            snapshot_df = materialize(df.to(old_lists.table(name).schema))
            if not compute_delta(old_lists.table(name), snapshot_df).isEmpty():
                changed_lists.append(name)
            if name in changed_lists or not self._holding("lists", name):
                new_lists[name] = snapshot_df
        if not new_lists:
            return version

        inputs = CorrectionInputs(
            *(self._scan("grounds", name, [0]) for name in CorrectionInputs._fields)
        )
        correction = Correction(
            inputs,
            self.model(),
            old_lists,
            old_lists.replacing(**new_lists),
            changed_lists,
        )

        def materialize_delta(table: str) -> tuple[str, DataFrame]:
            return table, materialize(correction.delta(table))

        deltas = run_concurrently(
            self._spark,
            (partial(materialize_delta, table) for table in correction.reach),
        )
        non_empty_deltas = {table: df for table, df in deltas if not df.isEmpty()}
        self._commit(version + 1, tables=non_empty_deltas, lists=new_lists)
        return version + 1

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = self._folder.sizes(f"[0-9]*/{COMPLETE_MARKER}")
        return sorted(int(marker.split("/")[0]) for marker in markers)

    def lists(self) -> Registers:
        """Return the current lists. Lists that were never supplied are empty."""
        latest_versions = {
            name: self._holding("lists", name)[-1:] for name in AFFECTED_TABLES
        }
        return Registers(
            self._spark,
            lambda name: self._scan(
                "lists", name, latest_versions[name], TABLE_SCHEMAS[name]
            ),
        )

    def model(self, version: int | None = None) -> StoredModel:
        """Return the model as of ``version`` (default: latest), applying deltas once per table."""
        target_version = max(self.versions()) if version is None else version

        def load_table(name: str) -> DataFrame:
            base_df = self.delta(name, 0).drop("copies")
            delta_versions = [
                v for v in self._holding("tables", name) if 0 < v <= target_version
            ]
            return (
                materialize(apply_deltas(base_df, self.delta(name, *delta_versions)))
                if delta_versions
                else base_df
            )

        return StoredModel(self._spark, load_table)

    def delta(self, table: str, *versions: int) -> DataFrame:
        """Return a table's delta rows for the versions; ``copies`` is negative for removed rows."""
        written_versions = sorted(
            set(versions).intersection(self._holding("tables", table))
        )
        return self._scan(
            "tables", table, written_versions, f"{MODEL_SCHEMAS[table]}, copies bigint"
        )

    def history(self) -> DataFrame:
        """Return total, added, removed and unplaced (no department) rows per version and table."""
        versions = self.versions()
        copies = col("copies")
        schema = "version bigint, table_name string, copies bigint, is_unplaced boolean"
        zero_rows = [
            (version, table, 0, False)
            for version in versions
            for table in MODEL_SCHEMAS
        ]
        change_dfs = [create_literal_df(self._spark, zero_rows, schema)]
        for table in MODEL_SCHEMAS:
            for version in set(versions).intersection(self._holding("tables", table)):
                delta_df = self.delta(table, version)
                is_unplaced = lit(
                    "department_id" in delta_df.columns and isnull("department_id")
                )
                change_dfs.append(
                    delta_df.select(lit(version), lit(table), copies, is_unplaced)
                )
        cumulative_window = Window.partitionBy("table_name").orderBy("version")
        unplaced_change = F.sum(when(col("is_unplaced"), copies).otherwise(0))
        return (
            reduce(DataFrame.union, change_dfs)
            .groupBy("version", "table_name")
            .agg(
                F.sum(F.sum(copies)).over(cumulative_window).alias("row_count"),
                F.sum(greatest(copies, lit(0))).alias("added"),
                F.sum(greatest(-copies, lit(0))).alias("removed"),
                F.sum(unplaced_change).over(cumulative_window).alias("unplaced"),
            )
        )

    def _commit(self, version: int, **tables_by_kind: Mapping[str, DataFrame]) -> None:
        with publishing(self._spark, f"{self._path}/{version}") as folder:
            write_tasks = (
                partial(df.write.parquet, f"{folder}/{kind}/{name}")
                for kind, tables in tables_by_kind.items()
                for name, df in tables.items()
            )
            run_concurrently(self._spark, write_tasks)

    def _holding(self, kind: str, name: str) -> list[int]:
        """Return the committed versions that wrote the given list or table, oldest first."""
        written_versions = {
            int(path.split("/")[0])
            for path in self._folder.sizes(f"[0-9]*/{kind}/{name}")
        }
        return [version for version in self.versions() if version in written_versions]

    def _scan(
        self, kind: str, name: str, versions: list[int], schema: str | None = None
    ) -> DataFrame:
        paths = [f"{self._path}/{version}/{kind}/{name}" for version in versions]
        if not paths:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.load(paths, "parquet", schema)
