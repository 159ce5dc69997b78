"""A folder of releases, of which exactly one is live.

    audits/3/           audit results for attempt 3, whether it passed or failed
    releases/3/         its eight tables and four reports as CSV, if it passed
    live/000000002-3    pointer file: the second switch made attempt 3 the live release

Releases are immutable and nothing is deleted. Readers follow the last pointer file in ``live``.
Creating that empty file is atomic on any file system, so a release goes live atomically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.cleaning.registers import Registers
from comarca.plans.model.models import MODEL_SCHEMAS, Model, StoredModel
from comarca.plans.releases import audit
from comarca.plans.runs.attempt import MODEL_TABLES, REPORT_SCHEMAS, REPORTS, RunAttempt
from comarca.sources.publication import COMPLETE_MARKER, claim_folder
from comarca.sources.sinks import read_csv_output, sink_parquet
from comarca.sources.tables import create_literal_df
from comarca.storage import materialize

AUDIT_SCHEMA = "attempt bigint, rule string, offenders bigint, total bigint, limit double, passed boolean"

_MARKER_FILE = "_COMARCA_RELEASES"


class ReleaseFolder:
    """Manages the releases under a path, which must be new, empty or an existing release folder.

    Supports concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = claim_folder(spark, path, _MARKER_FILE)

    def offer(self, candidate: Model, limits: audit.Thresholds | None = None) -> int:
        """Audit a model, publish it if it passes every rule, and return the attempt number.

        Thresholds default to 10%. Audit results are written first, so they persist even if writing
        the release fails, in which case the previous release stays live.
        """
        limits = audit.resolve_thresholds(limits or {})
        # Materialize the tables so that the published rows are exactly the audited rows.
        audited_tables = map(materialize, candidate.tables(*audit.AUDITED_TABLES))
        snapshot = candidate.replacing(
            **dict(zip(audit.AUDITED_TABLES, audited_tables))
        )
        live_metrics = (
            audit.AuditMetrics()
            if self.live_attempt() is None
            else audit.compute_audit_metrics(self.model())
        )
        results = audit.evaluate_rules(
            audit.compute_audit_metrics(snapshot), live_metrics, limits
        )

        attempt = max(self._numbers("audits/*"), default=0) + 1
        audit_df = create_literal_df(
            self._spark, [(attempt, *result) for result in results], AUDIT_SCHEMA
        )
        sink_parquet(audit_df, f"{self._path}/audits/{attempt}")
        if all(result.passed for result in results):
            run = RunAttempt(
                Registers.empty(self._spark), self._release(attempt), model=snapshot
            )
            run.write(*MODEL_TABLES, *REPORTS)
            self._folder.write(f"releases/{attempt}/{COMPLETE_MARKER}")
            self.make_live(attempt)
        return attempt

    def make_live(self, attempt: int) -> None:
        """Make a release live, e.g. to roll back. It must have passed its audit and be complete."""
        self._require_released(attempt)
        self._folder.write(f"live/{len(self._switches()) + 1:09}-{attempt}")

    def live_attempt(self) -> int | None:
        """Return the attempt number of the live release, or None if there is none."""
        return next(reversed(self._switches()), None)

    def read(self, name: str, attempt: int | None = None) -> DataFrame:
        """Read a table or report from a release, defaulting to the live one.

        Pass ``attempt`` for consistent reads across tables, as another release may go live.
        """
        attempt = self._require_released(attempt or self.live_attempt())
        schema = (MODEL_SCHEMAS | REPORT_SCHEMAS)[name]
        return read_csv_output(self._spark, f"{self._release(attempt)}/{name}", schema)

    def model(self) -> StoredModel:
        """Return the live model, pinned to the current release even if another goes live later."""
        attempt = self._require_released(self.live_attempt())
        return StoredModel(self._spark, lambda name: self.read(name, attempt))

    def audits(self) -> DataFrame:
        """Return the audit results of all attempts."""
        attempts = self._numbers(f"audits/*/{COMPLETE_MARKER}")
        folders = (f"{self._path}/audits/{attempt}" for attempt in attempts)
        return self._spark.read.schema(AUDIT_SCHEMA).parquet(*folders)

    def _release(self, attempt: int) -> str:
        return f"{self._path}/releases/{attempt}"

    def _require_released(self, attempt: int | None) -> int:
        if not self._folder.has(f"releases/{attempt}/{COMPLETE_MARKER}"):
            raise LookupError(
                f"{self._path} has no release {attempt or 'that is live'}."
            )
        return attempt

    def _numbers(self, pattern: str) -> list[int]:
        names = (path.split("/")[1] for path in self._folder.sizes(pattern))
        return [int(name) for name in names if name.isdigit()]

    def _switches(self) -> Sequence[int]:
        return [
            int(name.split("-")[1])
            for name in sorted(self._folder.sizes("live/[0-9]*"))
        ]
