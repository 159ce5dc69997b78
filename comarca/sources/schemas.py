"""Schemas of the input tables and source files. Raw cells are always strings."""

from collections.abc import Iterable

from comarca.conventions import LEVEL_FLAGS

ROW_ID = ("source_file", "row_no")

# Maps each centre register column to its CSV header, spelled exactly as in the source files.
CENTRE_HEADERS = {
    "province_code": "ID_PROV",
    "department_code": "ID_DEPTO",
    "province": "Provincia",
    "department": "Departamento",
    "centre_name": "Nombre",
    "address": "Domicilio",
    "storey": "Piso",
    "postcode": "CP",
    "phone_area": "cod_area",
    "phone": "Telefóno",
    "email_text": "Mail ",
    "web": "Web",
    "notes": "InfoAdicional",
    "latitude": "Latitud",
    "longitude": "Longitud",
    "location_type": "TipoLatitudLongitud",
    "data_source": "Fuente",
    "start_year": "año_inicio",
    "capacity": "Capacidad",
    "updated_year": "Actualizacion",
}

# Maps each school register column to its workbook header.
SCHOOL_HEADERS = {
    "province": "Jurisdicción",
    "school_code": "Cueanexo",
    "school_name": "Nombre",
    "sector": "Sector",
    "setting": "Ámbito",
    "address": "Domicilio",
    "postcode": "C. P.",
    "phone_area": "Código de área",
    "phone": "Teléfono",
    "locality_code": "Código de localidad",
    "locality": "Localidad",
    "department": "Departamento",
    "email_text": "Mail",
    "mainstream": "Común",
    "level_1": "Nivel inicial - Jardín maternal",
    "level_2": "Nivel inicial - Jardín de infantes",
    "level_3": "Primario",
    "level_4": "Secundario",
    "level_5": "Secundario - INET",
    "level_6": "SNU",
    "level_7": "SNU - INET",
}

# Sheet columns A to E of the census workbooks, which have no header.
CENSUS_CELLS = ("margin_note", "age", "population", "pct", "cumulative_pct")

UPDATE_CELLS = (
    "school_code",
    "school_name",
    "province",
    "department",
    "mainstream",
    *LEVEL_FLAGS,
)


def string_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema with a string column for each name."""
    return ", ".join(f"`{name}` string" for name in names)


def raw_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema of a raw table: lineage columns followed by string ``columns``."""
    return f"source_file string, row_no bigint, {string_fields_ddl(columns)}"


TABLE_SCHEMAS = {
    "school_rows": raw_schema(SCHOOL_HEADERS),
    "centre_rows": raw_schema(CENTRE_HEADERS),
    "census_rows": raw_schema(CENSUS_CELLS),
    "centre_files": "file_name string, content binary",
    "workbook_files": "file_name string, file_kind string, content binary",
    "school_updates": (
        "update_id bigint, changed_at timestamp, received_at timestamp, change_kind string, "
        + string_fields_ddl(UPDATE_CELLS)
    ),
    "centre_patches": "patch_id bigint, centre_name string, field_name string, new_value string",
    "department_aliases": "spelling string, replacement string, used_for string",
    "province_aliases": "spelling string, replacement string, used_for string",
    "extra_departments": "extra_id bigint, province_code string, department string",
}
