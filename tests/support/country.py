"""A synthetic country dataset, small enough to compute every expected result by hand.

Its departments are Abra (1) and Yermo (4) in Belmarán, the capital (2), Lejos (3) in a province
that no centre references, and the manually added Isla (5) in Belmarán, which has no population.
"""

from datetime import UTC, datetime

from tests.support.files import add_row_ids

CAPITAL = "Ciudad Autónoma de Belmarán"
MAIN_PROVINCE = "Belmarán"


def midnight_2024(month: int, day: int) -> datetime:
    """Return midnight UTC on the given day in 2024."""
    return datetime(2024, month, day, tzinfo=UTC)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build records from tuples of values; a short tuple omits the trailing columns."""
    return [dict(zip(columns.split(), row)) for row in rows]


CENSUS = table(
    "age population pct",
    ("Informe",),
    ("AREA # 06001", "Abra"),
    ("Edad", "Casos", "%"),
    ("4", "100", "0.1"),
    ("6", "300", "0.3"),
    ("40", "600", "0.6"),
    ("Total", "1000", "1"),
    (),
    ("AREA # 06002", "Yermo"),
    ("12", "100", "0.25"),
    ("12", "100", "0.25"),
    ("103", "300", "0.75"),
    ("Total", "400", "1"),
    ("AREA # 02001", "Comuna 1"),
    ("15", "2000", "0.5"),
    ("x", "2000", "0.5"),
    ("Total", "4000", "1"),
    ("AREA # 09001", "Lejos"),
    ("30", "10", "1"),
    ("RESUMEN",),
    ("30", "99", "1"),
)

CENTRES = table(
    "centre_name province_code province department department_code capacity email_text"
    " latitude longitude",
    (
        "Sol",
        "06",
        MAIN_PROVINCE,
        "Abra",
        "06001",
        "60",
        "a@uno.example a@uno.example",
        "-30",
        "-60",
    ),
    ("Luna", "6", MAIN_PROVINCE, "ABRA", "06002", "9", "A@uno.example", "-31", "-60"),
    ("Mar", "02", CAPITAL, CAPITAL, "2000", "0", "b@dos.example", "-34", "-60"),
    ("Mar", "02", CAPITAL, CAPITAL, "2000", "-", "b@dos.example", "-34", "-60"),
    ("Río", "06", MAIN_PROVINCE, "Llermo", "06002", "500", None, "-32", "-60"),
)

SCHOOLS = table(
    "school_code school_name mainstream province department locality_code level_2 level_3 sector"
    " email_text",
    ("1", "Una", "1", MAIN_PROVINCE, "Abra", "7", "1", "1", "Estatal", "a@uno.example"),
    ("01", "Una", "1", MAIN_PROVINCE, "ÁBRA", "07", " ", "1", "Estatal", "-"),
    ("2", "Dos", "1", MAIN_PROVINCE, "El Yermo", "7", " ", "1", "Estatal", " "),
    ("2", "Otra", "1", CAPITAL, "Comuna 1", "8", " ", " ", "Estatal"),
    ("3", "Tres", "1", MAIN_PROVINCE, "Vieja Abra", "7", " ", " ", "Privado"),
    ("4", "Cuatro", "1", "Lejana", "Lejos", "9", " ", "1", "Estatal"),
    ("5", "Cinco", " ", MAIN_PROVINCE, "Abra", None, "1"),
)

UPDATES = table(
    "update_id changed_at received_at change_kind school_code school_name province department"
    " mainstream",
    (
        1,
        midnight_2024(1, 31),
        midnight_2024(4, 1),
        "upsert",
        "1",
        "Una",
        MAIN_PROVINCE,
        "Yermo",
        "1",
    ),
    (2, midnight_2024(3, 1), midnight_2024(3, 2), "close", "1"),
    (3, None, midnight_2024(3, 3), "close", "2"),
    (4, midnight_2024(3, 4), midnight_2024(3, 4), "merge", "2"),
)


def make_country_tables() -> dict[str, list[dict]]:
    """Build the input tables for the sample country."""
    return {
        "census_rows": add_row_ids("census", CENSUS),
        "centre_rows": add_row_ids("centres", CENTRES),
        "school_rows": add_row_ids("schools", SCHOOLS),
        "school_updates": UPDATES,
        "centre_patches": table(
            "patch_id centre_name field_name new_value",
            (1, "Luna", "capacity", "150"),
            (2, "Luna", "capacity", "200"),
        ),
        "department_aliases": table(
            "spelling replacement used_for",
            ("el yermo", "yermo", "schools"),
            ("vieja abra", "la abra", "schools"),
            ("la abra", "abra", "schools"),
        ),
        "extra_departments": table(
            "extra_id province_code department", (1, "06", "isla")
        ),
    }
