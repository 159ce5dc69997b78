"""Small input tables with a high rate of edge cases and data quality issues.

All names, addresses and malformed values are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

from comarca.conventions import LEVEL_FLAGS
from comarca.sources.schemas import CENSUS_CELLS, CENTRE_HEADERS, SCHOOL_HEADERS
from tests.support.files import csv_bytes, workbook_bytes

MISSING_VALUES = [None, "", " ", "0", "-", "s/d"]
SET_FLAGS = ["1", "1", "1", "1.0", " 01 "]
UNSET_FLAGS = [None, "", " ", "  ", "0", "X", "1.5", "-1", "1\n", "11"]

# Province code, province and department as spelled in the source registers. Code 17 has two
# names, and codes 21 and 25 share one.
PLACES = [
    ("02", "Ciudad Autónoma de Belmarán", "Ciudad Autónoma de Belmarán"),
    ("2", "Ciudad Autónoma de Belmarán", "COMUNA 2"),
    ("x", "Ciudad de Belmarán", "Comuna 1"),
    ("06", "Belmarán", "ÑANDÚ"),
    ("06", "Belmarán", "Ñandú"),
    ("6.0", "Belmarán", "D'Arcy X-Ray"),
    (" 6", "Belmarán", "1§ de Mayo"),
    ("06", "Belmarán", "1º de Mayo"),
    ("06", "Belmarán", "Grl. Paz"),
    ("06", "Belmarán", "General Pas"),
    ("06", "Belmarán", "Nandu "),
    ("06", "Belmarán", "Abra"),
    ("06", "Belmarán", "Capital"),
    ("17", "Santa Irmelda", "Capital"),
    ("17", "Santa Irmelda", "Río Viejo"),
    ("17", "SANTA IRMELDA", "Río Nuevo"),
    ("21", "Gemelas", "Capital"),
    ("25", "Gemelas", "Capital"),
    ("25", "Gemelas", "Yermo"),
    ("93", 'Tierra, "Hielos"', "Hielos"),
    ("88", "Sin Censo", "Nada"),
]

# Area and name of census sections. Some areas are duplicated under a new name, or share a name.
AREAS = [
    ("AREA # 02001", "Comuna 1"),
    ("AREA # 02002", None),
    ("AREA # 06001", "Ñandú"),
    ("AREA # 06002", "D'ARCY x-ray"),
    ("AREA # 06003", "1º de Mayo"),
    ("AREA # 06004", "General Paz"),
    ("AREA # 06005", "Capital"),
    ("AREA # 06006", "Capital"),
    ("AREA # 06007", None),
    ("AREA # 06008", ""),
    ("AREA # 06009", "General Pan"),
    ("AREA # 17001", "Capital"),
    ("AREA # 17002", "Río Viejo"),
    ("AREA # 17002", "Río Nuevo"),
    ("AREA # 17003", "Comuna Rural"),
    ("AREA # 17004", "comuna chica"),
    ("AREA # 21001", "Capital"),
    ("AREA # 25001", "Capital"),
    ("AREA # 25002", "Yermo"),
    ("AREA # 77001", 'Dos\r\n"Líneas",\ny más '),
    ("AREA #", "Sin Código"),
    ("ver AREA # 06001", "Corrida"),
]

CENTRE_NAMES = [
    "Teatro Sol",
    'Peña "La Luz", sede 2',
    " Club\nNorte ",
    "Casa\r\nAzul",
    "Museo 🎭",
]
SCHOOL_NAMES = [
    "ESCUELA Nº 1 ÁLAMO",
    "Escuela Nº 1 Alamo",
    "ESCUELA N° 1 ALAMOS",
    "ESCUELA Nº 2 ÁLAMO",
    "JARDÍN Straße ﬁn",
    'COLEGIO "A, B"',
]
CONTACTS = [
    "ana@uno.example",
    "ANA@UNO.example; eva@uno.com.example",
    "eva@dos.example eva@dos.example",
    "peñasol@tres.example/leo@dos.example",
    "leo@dos.example",
    "sin@punto",
    "raro@.dos.example",
    "a@b.ex1c@d.example",
]
CAPACITIES = [
    "100",
    "101",
    "150.0",
    "100.5",
    "100.49",
    "0.4",
    "-2.5",
    " 300 ",
    "1,200",
    "1e3",
    ".",
]
COORDINATES = [
    "-26.1",
    "-26.10",
    "-68.25",
    "90",
    "-180",
    "180.5",
    "-26,5",
    "0.0",
    "texto",
    "45",
]
YEARS = ["2020", "1500", "2100.0", "2101", "80", "Guía"]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, with rows in random order."""
    rng = random.Random(seed)
    tables = {
        **make_edge_case_rows(seed),
        **_make_source_files(make_edge_case_file_rows(seed)),
        "school_updates": _random_updates(rng),
        "centre_patches": _make_patches(rng),
        "department_aliases": _make_aliases(
            ("grl. paz", "general paz", "schools"),
            ("grl. paz", "general pas", "centres"),
            ("general pas", "general paz", "centres"),
            ("1§ de mayo", "1º de mayo", "schools"),
            ("s/d", "yermo", "centres"),
            ("ida", "vuelta", "schools"),
            ("vuelta", "ida", "schools"),
            ("antes", "ida", "schools"),
            ("igual", "igual", "centres"),
            ("capital", "abra", "maps"),
        ),
        "province_aliases": _make_aliases(
            ("Ciudad de Belmarán", "Ciudad Autónoma de Belmarán", "schools"),
            ("Ciudad Autónoma de Belmarán", "CADB", "charts"),
            ('Tierra, "Hielos"', "Gemelas", "charts"),
        ),
        "extra_departments": [
            {"extra_id": 9, "province_code": "06", "department": "abra"},
            {"extra_id": -1, "province_code": "93", "department": "hielos"},
            {"extra_id": 3, "province_code": "6", "department": "nandu"},
            {"extra_id": 4, "province_code": "??", "department": "perdido"},
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_edge_case_rows(seed: int, areas: list[tuple] = AREAS) -> dict[str, list[dict]]:
    """Generate the raw centre, school and census tables."""
    rng = random.Random(seed)
    centres = [[_random_centre(rng) for _ in range(n)] for n in (90, 1, 40)]
    centres[2] += [*centres[0][:3], *centres[0][:1], {**centres[1][0], "web": "otra"}]
    return {
        "centre_rows": _assign_row_ids(rng, centres),
        "school_rows": _assign_row_ids(
            rng, [[_random_school(rng) for _ in range(n)] for n in (400, 1, 150)]
        ),
        "census_rows": _assign_row_ids(
            rng, [_random_census_file(rng, areas[n::2]) for n in (0, 1, 2)]
        ),
    }


def make_edge_case_file_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the raw rows stored in the readable source files of :func:`make_edge_case_tables`."""
    new_areas = [
        ("AREA # 06001", "Otro"),
        ("AREA # 06050", "Zeta"),
        ("AREA # 06050", "Beta"),
    ]
    tables = make_edge_case_rows(
        seed + 1000, [*AREAS[:8], *new_areas, ("AREA # 17050", None)]
    )
    return {
        "centre_rows": [
            {
                **{column: value or None for column, value in row.items()},
                "row_no": row_no,
            }
            for _, file_rows in groupby(
                tables["centre_rows"], lambda row: row["source_file"]
            )
            for row_no, row in enumerate(file_rows, 1)
        ],
        "school_rows": tables["school_rows"],
        "census_rows": [
            {**row, "source_file": f"census-{row['source_file']}"}
            for row in tables["census_rows"]
            if any(row[column] is not None for column in CENSUS_CELLS)
        ],
    }


def _pick(rng: random.Random, values: list, missing_rate: float = 0.12) -> str | None:
    return rng.choice(MISSING_VALUES if rng.random() < missing_rate else values)


def _random_place(rng: random.Random) -> dict:
    place = PLACES[3] if rng.random() < 0.3 else rng.choice(PLACES)
    columns = ("province_code", "province", "department")
    return {column: _pick(rng, [value], 0.05) for column, value in zip(columns, place)}


def _random_centre(rng: random.Random) -> dict:
    return {
        **{column: _pick(rng, ["uno", "Dos 2"], 0.5) for column in CENTRE_HEADERS},
        **_random_place(rng),
        "department_code": _pick(
            rng, ["02000", "6001", "06005", "06006", "17002.0", "99999", "x"]
        ),
        "centre_name": _pick(rng, [*CENTRE_NAMES, *(f"Centro {n}" for n in range(20))]),
        "email_text": _pick(rng, CONTACTS, 0.3),
        "capacity": _pick(rng, CAPACITIES),
        "location_type": _pick(rng, ["Exacta", "Exacta", "-68.2"]),
        **{column: _pick(rng, COORDINATES) for column in ("latitude", "longitude")},
        **{column: _pick(rng, YEARS) for column in ("start_year", "updated_year")},
    }


def _random_school(rng: random.Random) -> dict:
    code = 7 if rng.random() < 0.2 else rng.randrange(1, 300)
    flags = {
        f: rng.choice(SET_FLAGS if rng.random() < 0.25 else UNSET_FLAGS)
        for f in LEVEL_FLAGS
    }
    return {
        **{
            column: _pick(rng, ["uno", "Dos", "00", "  "], 0.4)
            for column in SCHOOL_HEADERS
        },
        **_random_place(rng),
        **flags,
        "school_code": _pick(
            rng, [f"{code}", f"00{code}", f"{code}.0", f" {code}", f"-{code}"]
        ),
        "school_name": _pick(rng, SCHOOL_NAMES),
        "locality_code": _pick(
            rng, ["00", "  ", "06001", f"{rng.randrange(6000, 6060)}"]
        ),
        "email_text": _pick(rng, CONTACTS, 0.4),
        "mainstream": rng.choice(SET_FLAGS if rng.random() < 0.85 else UNSET_FLAGS),
    }


def _random_census_file(rng: random.Random, areas: list[tuple]) -> list[dict]:
    def make_section(area: str, name: str | None) -> list[tuple]:
        ages = [2, 3, 5, 6, 6, 12, 13, 18, 19, 39, 40, 64, 65, 99, 100, 107]
        counts = [(age, 0 if name == "Yermo" else rng.randrange(500)) for age in ages]
        counts = rng.sample(counts, 13)
        total = _pick(rng, [str(sum(count for _, count in counts)), "12", "n/c"])
        return [
            (None, area, name, None, None),
            (None,) * 5,
            (None, "Edad", "Casos", "%", "Acumulado %"),
            *(
                (None, rng.choice([f"{a}", f"0{a}.0"]), str(n), "0.1", "0.5")
                for a, n in counts
            ),
            rng.choice([(None, "-1", "5", "0.1", None), (None, "7", "x", "0.1", None)]),
            rng.choice([(None, "8", "5", None, "1"), ("nota", None, None, None, None)]),
            *rng.choice(
                [[], [(None, "Total", total, "1", "1"), (None, "Total", "3", "1", "1")]]
            ),
        ]

    preamble = [(None, "4", "40", "0.1", None), (None, "Total", "40", "1", None)]
    summary = [
        (None, "RESUMEN", None, None, None),
        *make_section("AREA # 06099", "Tarde"),
    ]
    sections = [row for area in areas for row in make_section(*area)]
    rows = [*preamble, *sections, *(summary if len(areas) % 2 else [])]
    return [dict(zip(CENSUS_CELLS, row)) for row in rows]


def _assign_row_ids(rng: random.Random, files: list[list[dict]]) -> list[dict]:
    """Add ``source_file`` and ``row_no`` to each record.

    Row numbers start after any header rows and have random gaps, so that files span many blocks.
    """
    rows = []
    for name, records in zip(["b.dat", "Ñ.dat", "B.dat"], files):
        row_no = 13
        for record in records:
            row_no += rng.choice([1, 1, 1, 2, 5_000])
            rows.append({"source_file": name, "row_no": row_no, **record})
    return rows


def _random_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1000), 250):
        changed_at = datetime(2024, 1, 30, tzinfo=UTC) + timedelta(
            hours=12 * rng.randrange(60)
        )
        delay = rng.choice([timedelta(hours=h) for h in (-1, 1, 24, 24.0000003, 200)])
        fixed_fields = {
            "school_name": "Fija",
            "province": "Belmarán",
            "department": "Abra",
        }
        unchanged = (
            {**fixed_fields, **dict.fromkeys(LEVEL_FLAGS)} if rng.random() < 0.4 else {}
        )
        updates.append(
            {
                **_random_school(rng),
                **unchanged,
                "update_id": update_id,
                "changed_at": None if rng.random() < 0.05 else changed_at,
                "received_at": changed_at + delay,
                "change_kind": rng.choice(
                    [*["upsert"] * 8, "close", "close", "UPSERT", None]
                ),
            }
        )
    return updates + rng.choices(updates, k=40)


def _make_patches(rng: random.Random) -> list[dict]:
    patches = [
        ("Teatro Sol", "capacity", "90"),
        ("Teatro Sol", "capacity", "500"),
        ("Teatro Sol", "centre_name", "Centro 1"),
        ("Teatro Sol", "web", ""),
        ("Centro 1", "email_text", ""),
        ("Centro 2", "department", "GRL. PAZ"),
        ("Centro 3", "province_code", "17"),
        ("Centro 3", "row_no", "5"),
        ("Centro 4", "opening_hours", "9 a 5"),
        ("s/d", "capacity", "0"),
        ("Nadie", "capacity", "1"),
    ]
    columns = ("patch_id", "centre_name", "field_name", "new_value")
    ids = rng.sample(range(100), len(patches))
    return [
        dict(zip(columns, (patch_id, *patch))) for patch_id, patch in zip(ids, patches)
    ]


def _make_aliases(*entries: tuple[str, str, str]) -> list[dict]:
    return [
        dict(zip(("spelling", "replacement", "used_for"), entry)) for entry in entries
    ]


def _make_source_files(raw_tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    def group_rows_by_file(
        table: str, columns: list[str]
    ) -> dict[str, dict[int, list]]:
        files = {}
        for row in raw_tables[table]:
            files.setdefault(row["source_file"], {})[row["row_no"]] = [
                row[column] for column in columns
            ]
        return files

    centre_files = {
        name: csv_bytes([CENTRE_HEADERS.values(), *rows.values()])
        for name, rows in group_rows_by_file(
            "centre_rows", list(CENTRE_HEADERS)
        ).items()
    }
    school_header_rows = {1: ["Registro"], 7: list(SCHOOL_HEADERS.values())}
    workbooks = {
        ("schools", name): workbook_bytes(school_header_rows | rows)
        for name, rows in group_rows_by_file(
            "school_rows", list(SCHOOL_HEADERS)
        ).items()
    } | {
        ("census", name): workbook_bytes({1: ["Censo"], **rows})
        for name, rows in group_rows_by_file("census_rows", list(CENSUS_CELLS)).items()
    }
    centre_files["latin1.dat"] = "Nombre\nPeña\n".encode("latin-1")
    for kind in ("schools", "census"):
        workbooks[kind, f"{kind}-cut.dat"] = workbooks["schools", "b.dat"][:300]
    return {
        "centre_files": [
            {"file_name": name, "content": data} for name, data in centre_files.items()
        ],
        "workbook_files": [
            {"file_name": name, "file_kind": kind, "content": data}
            for (kind, name), data in workbooks.items()
        ],
    }
