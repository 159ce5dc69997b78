"""Domain constants and configuration for the country and its school system."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession

# Sentinel used by the source registers for missing values.
NO_DATA = "s/d"

# Education level labels, ordered by level id (1 to 7).
LEVEL_LABELS = (
    "Nivel inicial - Jardín Maternal",
    "Nivel inicial - Jardín de Infantes",
    "Primario",
    "Secundario",
    "Secundario - INET",
    "SNU",
    "SNU - INET",
)
LEVEL_FLAGS = {f"level_{level}": level for level in range(1, len(LEVEL_LABELS) + 1)}


@dataclass(frozen=True)
class EducationStage:
    """An education stage, with its level ids and inclusive age range."""

    label: str
    offerings_column: str
    population_column: str
    levels: tuple[int, ...]
    ages: tuple[int, int]


EDUCATION_STAGES = (
    EducationStage(
        "Jardines",
        "kindergartens",
        "kindergarten_population",
        levels=(1, 2),
        ages=(3, 5),
    ),
    EducationStage(
        "Primarias", "primaries", "primary_population", levels=(3,), ages=(6, 12)
    ),
    EducationStage(
        "Secundarios",
        "secondaries",
        "secondary_population",
        levels=(4, 5),
        ages=(13, 18),
    ),
)

AgeBands = Sequence[tuple[int, int]]

AGE_BANDS = tuple(stage.ages for stage in EDUCATION_STAGES)

# A cultural centre counts as large if its capacity exceeds this threshold.
CAPACITY_LIMIT = 100


def stages_with_age_bands(age_bands: AgeBands) -> list[EducationStage]:
    """Return the education stages with their age ranges overridden, one band per stage."""
    return [
        replace(stage, ages=band)
        for stage, band in zip(EDUCATION_STAGES, age_bands, strict=True)
    ]


@dataclass(frozen=True)
class Territory:
    """Names and codes of the places that need special handling.

    The sources report the capital by ward; the model rolls it up into a single department.
    """

    capital_province: str = "Ciudad Autónoma de Belmarán"
    capital_department: str = "ciudad autonoma de belmaran"
    capital_province_code: str = "02"
    capital_department_code: str = "000"
    ward_prefix: str = "Comuna"
    main_province: str = "Belmarán"

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Territory":
        """Take each field from the setting ``spark.comarca.<field>``, where it is set."""
        return cls(
            *(
                spark.conf.get(f"spark.comarca.{field.name}", field.default)
                for field in fields(cls)
            )
        )
