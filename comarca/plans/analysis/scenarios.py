"""Sensitivity of department need ranks to the choice of age bands and capacity limit."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from comarca.concurrency import run_concurrently
from comarca.conventions import (
    AGE_BANDS,
    CAPACITY_LIMIT,
    EDUCATION_STAGES,
    AgeBands,
    stages_with_age_bands,
)
from comarca.operators.joins import join_totals
from comarca.operators.ordering import rank_descending
from comarca.operators.reshape import unpivot_measures
from comarca.plans.analysis.supply import SERVICES, need_sort_keys
from comarca.plans.cleaning.registers import Registers
from comarca.plans.model.models import DerivedModel
from comarca.plans.reports import coverage
from comarca.plans.reports.positions import in_reading_order
from comarca.sources.sinks import sink_csv
from comarca.storage import materialize


class Scenario(NamedTuple):
    """Inclusive age bands for the three education stages and the large-centre capacity threshold."""

    name: str
    age_bands: AgeBands
    capacity_limit: int


SCENARIOS = (
    Scenario("standard", AGE_BANDS, CAPACITY_LIMIT),
    Scenario("early", ((0, 5), (6, 11), (12, 17)), 50),
    Scenario("wide", ((3, 6), (6, 13), (12, 19)), 300),
)


def compare_scenarios(
    registers: Registers, scenarios: Sequence[Scenario], out_dir: str
) -> DataFrame:
    """Write each scenario's two reports and return the department need ranks for all scenarios.

    The registers are aggregated once, with a separate set of columns for each scenario.
    """
    scenarios = [Scenario(*scenario) for scenario in scenarios]
    if (
        not 0
        < len(scenarios)
        == len({scenario.name for scenario in scenarios if scenario.name})
    ):
        raise ValueError("Give at least one scenario, each with a name of its own.")
    stages = [
        replace(stage, population_column=f"{stage.population_column}_{index}")
        for index, scenario in enumerate(scenarios)
        for stage in stages_with_age_bands(scenario.age_bands)
    ]
    limits = {
        f"large_centres_{n}": scenario.capacity_limit
        for n, scenario in enumerate(scenarios)
    }
    model = DerivedModel(registers, stages)
    head_counts, offerings, large_centres = model.compute(
        attrgetter("head_counts"),
        DerivedModel.offerings,
        partial(coverage.centres_above, limits=limits),
    )
    department_population = coverage.known_places(model).join(
        head_counts, "department_id"
    )
    department_metrics = materialize(
        join_totals(department_population, "department_id", offerings, large_centres)
    )

    def run_scenario(index: int, scenario: Scenario) -> DataFrame:
        scenario_columns = [
            "large_centres",
            *(stage.population_column for stage in EDUCATION_STAGES),
        ]
        rename_map = {f"{column}_{index}": column for column in scenario_columns}
        departments = department_metrics.withColumnsRenamed(rename_map).withColumn(
            "scenario", lit(scenario.name)
        )
        reports = {
            "level_coverage": departments.select(
                *coverage.coverage_columns(EDUCATION_STAGES)
            ),
            "large_centres": coverage.aggregate_by_place_names(
                model, large_centres.withColumnsRenamed(rename_map)
            ),
        }
        folder = quote(scenario.name, safe="").replace(".", "%2E")
        for report_name, report_df in reports.items():
            sink_csv(
                in_reading_order(report_df, report_name),
                f"{out_dir}/{folder}/{report_name}",
            )
        id_columns = ["scenario", "department_id", "province"]
        services = SERVICES | {
            "Centros": {"supply": "large_centres", "people": "population"}
        }
        return unpivot_measures(departments, id_columns, "service", services)

    scenario_dfs = run_concurrently(
        model.spark, (partial(run_scenario, *entry) for entry in enumerate(scenarios))
    )
    return _rank_needs(reduce(DataFrame.union, scenario_dfs), scenarios[0].name)


def _rank_needs(needs_df: DataFrame, baseline_name: str) -> DataFrame:
    population = col("people")
    # Rows with zero population sort last, so they do not affect the other ranks.
    sort_keys = [population > 0, *need_sort_keys(population, col("supply"))]
    ranked_df = rank_descending(
        needs_df, ["scenario", "province", "service"], sort_keys, "place"
    )
    rank = when(population > 0, col("place"))
    department_service_window = Window.partitionBy("department_id", "service")
    baseline_rank = F.max(when(col("scenario") == baseline_name, rank)).over(
        department_service_window
    )
    return ranked_df.select(
        *("scenario", "department_id", "service", "province", "supply", "people"),
        rank.alias("need_rank"),
        (rank - baseline_rank).alias("rank_change"),
    )
