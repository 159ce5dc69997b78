"""Data quality rules that check a candidate model on its own and against the live release."""

from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from comarca.concurrency import run_concurrently
from comarca.plans.model.models import Model

AUDIT_RULES = (
    "unplaced_schools",
    "unplaced_centres",
    "repeated_school_ids",
    "lost_schools",
    "lost_centres",
    "lost_people",
)
AUDITED_TABLES = ("schools", "centres", "population")
DEFAULT_THRESHOLD = Fraction(1, 10)

# Maximum allowed violation rate, keyed by rule name.
Thresholds = Mapping[str, float | Fraction]


class AuditMetrics(NamedTuple):
    """Model counts used by the audit rules. The defaults represent a missing model."""

    schools: int = 0
    unplaced_schools: int = 0
    school_ids: int = 0
    repeated_school_ids: int = 0
    centres: int = 0
    unplaced_centres: int = 0
    people: int = 0


class RuleResult(NamedTuple):
    """The result of evaluating one rule against a candidate model."""

    rule: str
    offenders: int
    total: int
    limit: float
    passed: bool


def compute_audit_metrics(model: Model) -> AuditMetrics:
    """Compute the audit metrics in a single pass over each audited table."""
    unmatched_count = count_if(isnull("department_id")).alias("unplaced")
    counts_by_id = model.schools.groupBy("school_id").agg(
        count("*").alias("rows"), unmatched_count
    )
    is_duplicate = isnotnull("school_id") & (col("rows") > 1)
    totals = (
        counts_by_id.agg(
            F.sum("rows"), F.sum("unplaced"), count("school_id"), count_if(is_duplicate)
        ),
        model.centres.agg(count("*"), unmatched_count),
        model.population.agg(F.sum("population")),
    )
    rows = run_concurrently(model.spark, (df.first for df in totals))
    return AuditMetrics(*(value or 0 for row in rows for value in row))


def resolve_thresholds(limits: Thresholds) -> dict[str, Fraction]:
    """Return each rule's threshold as an exact fraction, so that 0.3 allows exactly 3 of 10."""
    if unknown_rules := limits.keys() - set(AUDIT_RULES):
        raise ValueError(
            f"There is no rule {min(unknown_rules)!r}; the rules are {', '.join(AUDIT_RULES)}."
        )
    thresholds = {
        rule: Fraction(str(limits.get(rule, DEFAULT_THRESHOLD))) for rule in AUDIT_RULES
    }
    if not all(0 <= threshold <= 1 for threshold in thresholds.values()):
        raise ValueError("A limit is a share between 0 and 1.")
    return thresholds


def evaluate_rules(
    candidate: AuditMetrics, live: AuditMetrics, limits: Mapping[str, Fraction]
) -> list[RuleResult]:
    """Evaluate every rule. An increase over the live release is not a violation."""

    def compute_shortfall(candidate_count: int, live_count: int) -> tuple[int, int]:
        return max(live_count - candidate_count, 0), live_count

    counts_by_rule = {
        "unplaced_schools": (candidate.unplaced_schools, candidate.schools),
        "unplaced_centres": (candidate.unplaced_centres, candidate.centres),
        "repeated_school_ids": (candidate.repeated_school_ids, candidate.school_ids),
        "lost_schools": compute_shortfall(candidate.schools, live.schools),
        "lost_centres": compute_shortfall(candidate.centres, live.centres),
        "lost_people": compute_shortfall(candidate.people, live.people),
    }
    return [
        RuleResult(
            rule,
            violations,
            total,
            float(limits[rule]),
            violations <= limits[rule] * total,
        )
        for rule, (violations, total) in counts_by_rule.items()
    ]
