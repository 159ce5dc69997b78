"""A model that uses fallback matching to assign departments to unmatched schools and centres."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from comarca.concurrency import computed_once
from comarca.plans.cleaning.schools import filter_mainstream
from comarca.plans.model import entities
from comarca.plans.model.geography import SCHOOL_PLACE_KEY
from comarca.plans.model.models import DerivedModel
from comarca.plans.recovery import evidence
from comarca.plans.recovery.evidence import UNMATCHED_ROW_KEY
from comarca.sources.schemas import ROW_ID
from comarca.storage import materialize


class RecoveredModel(DerivedModel):
    """Rows matched by name are never reassigned; recovered rows are not used to match others."""

    @computed_once
    def recoveries(self) -> DataFrame:
        """Return each unmatched row with all its ``proposals``, selecting the most reliable one."""
        schools, centres = self.tables("_school_records", "_centre_records")
        unmatched = materialize(
            schools.withColumn("register", lit("schools"))
            .unionByName(
                centres.withColumn("register", lit("centres")), allowMissingColumns=True
            )
            .where(isnull("department_id"))
            .select(
                *UNMATCHED_ROW_KEY, *SCHOOL_PLACE_KEY, "province_id", "department_code"
            )
        )
        methods = {
            "alias": partial(evidence.by_alias_chain, unmatched),
            "code": partial(evidence.by_area_code, unmatched),
            "spelling": partial(evidence.by_spelling, unmatched),
            "location": lambda _: evidence.infer_department_by_location(centres),
        }
        proposal_dfs = (
            matches.dropna().withColumns(
                {"precedence": lit(index), "method": lit(method)}
            )
            for index, (method, matches) in enumerate(
                zip(methods, self.compute(*methods.values()))
            )
        )
        sorted_proposals = sort_array(
            collect_list(struct("precedence", "method", "department_id"))
        )
        by_row = reduce(DataFrame.union, proposal_dfs).groupBy(*UNMATCHED_ROW_KEY)
        proposals = by_row.agg(sorted_proposals.alias("proposals"))
        best_proposal = get("proposals", 0)
        distinct_ids = array_distinct("proposals.department_id")
        return materialize(
            unmatched.join(proposals, UNMATCHED_ROW_KEY, "left").select(
                *UNMATCHED_ROW_KEY,
                best_proposal["department_id"].alias("department_id"),
                best_proposal["method"].alias("method"),
                (size(distinct_ids) > 1).eqNullSafe(True).alias("disputed"),
                *SCHOOL_PLACE_KEY,
                "proposals",
            )
        )

    @computed_once
    def schools(self) -> DataFrame:
        records = self._with_recovered(self._school_records, "schools")
        return entities.build_schools(records, ["department_id"])

    @computed_once
    def placed_centres(self) -> DataFrame:
        return self._with_recovered(self._centre_records, "centres")

    @computed_once
    def centre_emails(self) -> DataFrame:
        return entities.build_centre_emails(self._centre_records)

    @computed_once
    def _school_records(self) -> DataFrame:
        conformed = self.conform_schools(
            filter_mainstream(self.registers.table("school_rows"))
        )
        columns = ["school_code", "school_name", *SCHOOL_PLACE_KEY]
        return materialize(conformed.select(*ROW_ID, *columns, "department_id"))

    @computed_once
    def _centre_records(self) -> DataFrame:
        return evidence.centres_with_coordinates(self)

    def _with_recovered(self, records: DataFrame, register: str) -> DataFrame:
        register_recoveries = self.recoveries.where(col("register") == register)
        recovered_ids = register_recoveries.select(
            *ROW_ID, col("department_id").alias("recovered_id")
        )
        joined = records.join(recovered_ids, list(ROW_ID), "left")
        return joined.withColumn(
            "department_id", coalesce("department_id", "recovered_id")
        )
