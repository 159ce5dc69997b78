"""The jobs' results stated a second time, in DuckDB's SQL, so that tests can compare the two.

Each ``sql/<name>.sql`` beside the jobs holds one query. It may read the input tables and, by their
names, the results of the other files. It may also apply the shorthands below to a column.
"""

import re
from functools import cache
from pathlib import Path

_IS_NUMBER_SQL = r"regexp_full_match($, ' *-?[0-9]{1,15}(\.[0-9]+)? *')"
_AS_INTEGER_SQL = (
    r"CASE WHEN regexp_full_match($, ' *-?[0-9]{1,15}(\.0+)? *') "
    "THEN CAST(split_part(trim($), '.', 1) AS BIGINT) END"
)
_IS_MISSING_SQL = "coalesce($, '') IN ('', ' ', '0', '-', 's/d')"
SQL_MACROS = {
    "as_number": f"CASE WHEN {_IS_NUMBER_SQL} THEN CAST(trim($) AS DOUBLE) END",
    "as_integer": _AS_INTEGER_SQL,
    "as_id": f"nullif(greatest({_AS_INTEGER_SQL}, 0), 0)",
    "is_set": f"coalesce({_AS_INTEGER_SQL} = 1, false)",
    "is_missing": _IS_MISSING_SQL,
    "or_no_data": f"CASE WHEN {_IS_MISSING_SQL} THEN 's/d' ELSE $ END",
    "folded": "lower(strip_accents($))",
    "titled": (
        r"array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all($, '\pL+|\PL+')], '')"
    ),
    "emails_in": r"regexp_extract_all($, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')",
    "in_alphabet": (
        "array_to_string([chr(list_position(alphabet, c)) FOR c IN split($, '') IF c <> ''], '')"
    ),
    "provider_of": "lower(split_part(split_part($, '@', 2), '.', 1))",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def spec_files() -> dict[str, Path]:
    """Every SQL file of the package, by the name of what it computes."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_spec_sql(name: str) -> str:
    """One self-contained query over the input tables for the named result."""
    steps: dict[str, str] = {}

    def add(step: str) -> None:
        text = spec_files()[step].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(text):
            if table in spec_files() and table not in steps:
                add(table)
        steps[step] = _MACRO_CALL_PATTERN.sub(_expand_macro, text)

    add(name)
    definitions = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})" for step, text in steps.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    return f"({SQL_MACROS[call[1]].replace('$', call[2])})"
