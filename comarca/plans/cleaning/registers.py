"""Access to a run's raw input tables and their cleaned versions."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from comarca.concurrency import computed_once, once_per_name
from comarca.conventions import Territory
from comarca.operators.joins import resolve_on_distinct_values
from comarca.operators.patches import pivot_patches_by_key
from comarca.plans.cleaning import centres, schools
from comarca.plans.cleaning.aliases import get_alias_lookup
from comarca.plans.ingest.deliveries import FILE_KINDS
from comarca.sizes import is_small
from comarca.sources.schemas import ROW_ID, TABLE_SCHEMAS
from comarca.sources.tables import create_literal_df, read_table


class Registers:
    """Lazily loads the input tables by name and cleans them."""

    def __init__(self, spark: SparkSession, table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = once_per_name(table)
        self.territory = Territory.from_session(spark)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create an instance that reads its tables from a data folder."""
        return cls(spark, partial(read_table, spark, data_dir))

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Create an instance in which every table is empty."""
        return cls(
            spark, lambda name: create_literal_df(spark, [], TABLE_SCHEMAS[name])
        )

    @classmethod
    def from_delivery(cls, spark: SparkSession, data_dir: str, out_dir: str) -> Self:
        """Use a data folder's delivered files as the raw tables, writing rejects to ``out_dir``."""
        if out_dir.rstrip("/") == data_dir.rstrip("/"):
            raise ValueError(
                "The outputs need their own folder: two are named like input folders."
            )

        def load_table(name: str) -> DataFrame:
            if name in FILE_KINDS:
                return FILE_KINDS[name].ingest(spark, data_dir, out_dir)
            return read_table(spark, data_dir, name)

        return cls(spark, load_table)

    def replacing(self, **tables: DataFrame) -> "Registers":
        """Return a copy with the given tables overridden, for example by streaming DataFrames."""
        return Registers(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def repaired_centres(self, columns: Sequence[str]) -> DataFrame:
        """Return the given centre columns with missing values normalised and patches applied."""
        patches_df = pivot_patches_by_key(
            self.table("centre_patches"), "centre_name", columns
        )
        return centres.repair_cells(self.table("centre_rows"), patches_df, columns)

    def clean_centres(
        self, raw_df: DataFrame, keep: Sequence[str] = ROW_ID
    ) -> DataFrame:
        """Clean raw centre rows, such as a batch or a later delivery, passing ``keep`` through."""
        repaired_df = centres.repair_cells(
            raw_df, self._model_patches, centres.MODEL_COLUMNS, keep
        )
        return centres.standardise_departments(repaired_df, self.centre_aliases)

    def standardise_schools(
        self,
        df: DataFrame,
        enrich_places: Callable[[DataFrame], DataFrame] = lambda places_df: places_df,
        lookup_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Clean the columns shared by school rows and corrections; other columns pass through.

        ``enrich_places`` may add columns to the cleaned place names by joining to ``lookup_dfs``.
        If any lookup needs a shuffle, all lookups run on the distinct places, so the full input is
        shuffled only once.
        """

        def resolve_places(places_df: DataFrame) -> DataFrame:
            return enrich_places(
                schools.standardise_places(
                    places_df, *self._school_aliases, self.territory
                )
            )

        df = schools.standardise_cells(df)
        if all(map(is_small, [*self._school_aliases, *lookup_dfs])):
            return resolve_places(df)
        return resolve_on_distinct_values(
            df, ["province", "department"], resolve_places
        )

    @computed_once
    def centre_aliases(self) -> DataFrame:
        """The department alias lookup for centres."""
        return get_alias_lookup(self.table("department_aliases"), "centres")

    @computed_once
    def centre_records(self) -> DataFrame:
        """The cleaned centres keyed by row id, for jobs that do not need ``centre_id``."""
        return self.clean_centres(self.table("centre_rows"))

    @computed_once
    def centres(self) -> DataFrame:
        """The cleaned centres keyed by ``centre_id``."""
        return centres.assign_centre_ids(self.centre_records, self.table("centre_rows"))

    @computed_once
    def schools(self) -> DataFrame:
        """Mainstream school rows, duplicates included, with standard names and boolean flags."""
        cleaned_df = self.standardise_schools(
            schools.filter_mainstream(self.table("school_rows"))
        )
        return cleaned_df.select(*ROW_ID, *schools.MODEL_CELLS)

    @computed_once
    def school_register(self) -> DataFrame:
        """The latest record for each school id."""
        return schools.get_latest_entries(self.schools)

    @computed_once
    def _model_patches(self) -> DataFrame:
        return pivot_patches_by_key(
            self.table("centre_patches"), "centre_name", centres.MODEL_COLUMNS
        )

    @computed_once
    def _school_aliases(self) -> list[DataFrame]:
        table_names = ("department_aliases", "province_aliases")
        return [get_alias_lookup(self.table(name), "schools") for name in table_names]
