"""Write the outputs of a run, each to its own CSV folder."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from comarca.concurrency import once_per_name, run_concurrently
from comarca.plans.cleaning.registers import Registers
from comarca.plans.cleaning.schools import level_flag_blank_ratio
from comarca.plans.model.models import MODEL_SCHEMAS, DerivedModel, Model, StoredModel
from comarca.plans.reports import charts, coverage, providers
from comarca.plans.reports.positions import READING_ORDERS, in_reading_order
from comarca.plans.runs.ledger import Ledger
from comarca.sources.sinks import read_csv_output, sink_csv
from comarca.storage import materialize

_PLACE_SCHEMA = (
    "position bigint, department_id bigint, province string, department string"
)
REPORT_SCHEMAS = {
    "level_coverage": (
        f"{_PLACE_SCHEMA}, kindergartens bigint, kindergarten_population bigint, primaries bigint, "
        "primary_population bigint, secondaries bigint, secondary_population bigint"
    ),
    "large_centres": "position bigint, province string, department string, large_centres bigint",
    "department_summary": f"{_PLACE_SCHEMA}, schools bigint, centres bigint, population bigint",
    "top_email_providers": f"{_PLACE_SCHEMA}, provider string",
}

_REPORT_BUILDERS = {
    "level_coverage": coverage.level_coverage,
    "large_centres": coverage.large_centres,
    "department_summary": coverage.department_summary,
    "top_email_providers": providers.top_email_providers,
}

MODEL_TABLES = tuple(MODEL_SCHEMAS)
REPORTS = tuple(REPORT_SCHEMAS)
CHARTS = (
    "centres_per_province",
    "supply_vs_population",
    "school_distribution",
    "per_capita_rates",
)
HEADLINE_METRICS = ("level_flag_blank_ratio", "dominant_provider")

# Model tables used for manual lookups are globally sorted by these keys across their part files.
_OUTPUT_SORT_KEYS = {
    "provinces": ["province_id"],
    "departments": ["department_id"],
    "centres": ["name", "centre_id"],
    "school_levels": ["school_id", "level_id"],
}
_FREQUENTLY_READ_TABLES = ("provinces", "departments", "centres", "schools")


class RunStopped(Exception):
    """Raised when an attempt reaches ``stop_at``. Resume in the same folder to complete the run."""


class RunAttempt:
    """A single attempt at a run. With ``resume``, outputs from earlier attempts are reused.

    The model is derived from the registers unless ``model`` is given. ``stop_at`` simulates a
    worst-case crash: the attempt stops after writing that output's files but before recording it
    in the ledger. Reports are built from the written files; disable ``read_from_output`` if the
    model is already persisted.
    """

    def __init__(
        self,
        registers: Registers,
        out_dir: str,
        resume: bool = False,
        stop_at: str | None = None,
        model: Model | None = None,
        read_from_output: bool = True,
    ):
        self.spark = registers.spark
        self.out_dir = out_dir
        self.ledger = Ledger(self.spark, out_dir, resume)
        self._registers = registers
        self._stop_at = stop_at
        self._finished_before = self.ledger.finished()
        self._source_model = model or DerivedModel(registers, whole=True)
        output_model = StoredModel(self.spark, self._parsed)
        self._stored_model = output_model if read_from_output else self._source_model
        self._finish = once_per_name(self._write_unless_finished)

    def write(self, *names: str) -> None:
        """Write the named outputs concurrently, each after its upstream dependencies."""
        steps = [partial(self._finish, name) for name in names]
        # Prefetch the model tables concurrently, since a report would load them sequentially.
        if set(REPORTS).intersection(names).difference(self._finished_before):
            steps.append(partial(self._stored_model.tables, *MODEL_TABLES))
        run_concurrently(self.spark, steps)

    def read(self, name: str) -> DataFrame:
        """Read a stored model table or report, writing it first if it is not yet complete."""
        self._finish(name)
        schema = (MODEL_SCHEMAS | REPORT_SCHEMAS)[name]
        return read_csv_output(self.spark, f"{self.out_dir}/{name}", schema)

    def describe(self) -> DataFrame:
        """Return size statistics for each completed model table and report, read from its files."""
        finished = self.ledger.finished()
        stats_dfs = (
            _compute_content_stats(self.read(name)).select(
                lit(name).alias("output_name"),
                "*",
                lit(finished[name]).cast("bigint").alias("attempt"),
            )
            for name in MODEL_TABLES + REPORTS
            if name in finished
        )
        return reduce(DataFrame.unionByName, stats_dfs)

    def _parsed(self, name: str) -> DataFrame:
        """Read a model table, materializing frequently read ones so they are parsed only once."""
        return (
            materialize(self.read(name))
            if name in _FREQUENTLY_READ_TABLES
            else self.read(name)
        )

    def _write_unless_finished(self, name: str) -> None:
        if name in self._finished_before:
            return
        df = self._compute(name)
        if name in READING_ORDERS:
            df = in_reading_order(df, name)
        sink_csv(df, f"{self.out_dir}/{name}")
        if name == self._stop_at:
            raise RunStopped(name)
        self.ledger.record(name)

    def _compute(self, name: str) -> DataFrame:
        get_table = self._registers.table
        territory = self._registers.territory
        match name:
            case _ if name in MODEL_TABLES:
                df = getattr(self._source_model, name)
                return (
                    df.orderBy(*_OUTPUT_SORT_KEYS[name])
                    if name in _OUTPUT_SORT_KEYS
                    else df
                )
            case _ if name in REPORTS:
                return _REPORT_BUILDERS[name](self._stored_model)
            case "centres_per_province":
                return charts.centres_per_province(
                    self._stored_model, get_table("province_aliases")
                )
            case "supply_vs_population":
                return charts.supply_vs_population(self.read("level_coverage"))
            case "school_distribution":
                aliases = get_table("province_aliases")
                observations = charts.school_observations(
                    self._stored_model, aliases, territory
                )
                return charts.school_distribution(observations)
            case "per_capita_rates":
                return charts.per_capita_rates(
                    self.read("department_summary"), territory
                )
            case "level_flag_blank_ratio":
                return level_flag_blank_ratio(get_table("school_rows"))
            case "dominant_provider":
                return providers.dominant_provider(self.read("top_email_providers"))
        raise ValueError(f"A run has no output named {name!r}.")


def write_reports(model: Model, out_dir: str) -> None:
    """Write the four reports, sorted for display, from a model that is persisted elsewhere."""

    def write_report(name: str) -> None:
        sink_csv(
            in_reading_order(_REPORT_BUILDERS[name](model), name), f"{out_dir}/{name}"
        )

    run_concurrently(model.spark, (partial(write_report, name) for name in REPORTS))


def _compute_content_stats(df: DataFrame) -> DataFrame:
    lengths = [zeroifnull(F.length(df[name].cast("string"))) for name in df.columns]
    return df.agg(
        count("*").alias("row_count"),
        sum(count_if(length == 0) for length in lengths).alias("empty_fields"),
        zeroifnull(F.sum(sum(lengths))).alias("characters"),
    )
