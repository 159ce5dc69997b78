"""Tests for column-shifted records and later deliveries, using data with known ground truth."""

import random

import pytest

from comarca.operators.patches import patch_rows, resolve_patch_conflicts
from comarca.plans.cleaning.registers import Registers
from comarca.plans.quality.jobs import propose_centre_patches
from comarca.plans.quality.shifted import detect_shifted_records, propose_patches
from comarca.sources.schemas import CENTRE_HEADERS, ROW_ID
from comarca.sources.tables import read_table
from tests.support.centres import make_valid_centre
from tests.support.files import add_row_ids
from tests.support.frames import make_input_df

CELLS = list(CENTRE_HEADERS)


def insert_stray_cell(centre, column):
    """Return the record with a synthetic cell inserted at ``column``, shifting the rest right."""
    values = [centre[cell] for cell in CELLS]
    values.insert(CELLS.index(column), "puerta del fondo")
    return dict(zip(CELLS, values))


def test_proposed_patches_restore_shifted_records(spark):
    rng = random.Random(8)
    centres = [make_valid_centre(rng) for _ in range(300)]
    shift_columns = dict(
        enumerate(["address", "postcode", "phone", "email_text", "latitude"] * 4)
    )
    rows = [
        insert_stray_cell(c, shift_columns[n]) if n in shift_columns else c
        for n, c in enumerate(centres)
    ]
    rows.append({**centres[-1], "latitude": "x", "longitude": "x", "start_year": "x"})
    proposals = propose_patches(
        make_input_df(spark, "centre_rows", add_row_ids("a.csv", rows, first=0)),
        make_input_df(spark, "centre_patches"),
    ).collect()

    (unrepairable,) = (row for row in proposals if row.patch_id is None)
    assert (unrepairable.row_no, unrepairable.name_is_safe) == (300, False)
    proposals.remove(unrepairable)
    assert {patch.row_no for patch in proposals} == set(shift_columns)
    for patch in proposals:
        assert patch.name_is_safe == (patch.centre_name != "Centro Cultural")
        assert patch.old_value == rows[patch.row_no][patch.field_name]
        rows[patch.row_no][patch.field_name] = patch.new_value or None
    assert [rows[n] for n in shift_columns] == [
        {**centres[n], "updated_year": None} for n in shift_columns
    ]


def test_proposals_match_manual_patches(spark, sample_dir):
    proposals = propose_centre_patches(spark, sample_dir).collect()
    # Manual patches also restore the truncated last cell and revise capacities.
    comparable = [
        patch
        for patch in proposals
        if patch.hand_value is not None
        and patch.field_name not in ("updated_year", "capacity")
    ]
    assert len(comparable) > 100
    assert [patch.new_value for patch in comparable] == [
        patch.hand_value for patch in comparable
    ]


def test_safe_proposals_repair_records_without_overriding_manual_patches(
    spark, sample_dir
):
    rows, manual_patches = (
        read_table(spark, sample_dir, n) for n in ("centre_rows", "centre_patches")
    )
    proposals = propose_patches(rows, manual_patches).where("name_is_safe")
    patches = manual_patches.unionByName(proposals.select(*manual_patches.columns))

    def row_ids(df):
        return set(df.select(*ROW_ID).collect())

    def shifted_row_ids(applied):
        return row_ids(
            detect_shifted_records(
                patch_rows(rows, "centre_name", applied, CELLS), applied
            )
        )

    assert shifted_row_ids(manual_patches) & row_ids(proposals)
    assert shifted_row_ids(patches) == shifted_row_ids(manual_patches) - row_ids(
        proposals
    )
    before, after = (
        resolve_patch_conflicts(p, "centre_name", CELLS).collect()
        for p in (manual_patches, patches)
    )
    assert set(before) < set(after)


@pytest.mark.parametrize("sound_names", [[], [None, "", "0", "s/d"]])
def test_safe_proposals_preserve_valid_records_when_names_are_missing(
    spark, sound_names
):
    rng = random.Random(25)
    valid_centres = [make_valid_centre(rng) for _ in range(100)]
    valid_centres += [
        make_valid_centre(rng) | {"centre_name": name} for name in sound_names
    ]
    shifted = insert_stray_cell(
        make_valid_centre(rng) | {"centre_name": "-", "capacity": "777"}, "address"
    )
    rows = make_input_df(
        spark, "centre_rows", add_row_ids("a.csv", [*valid_centres, shifted])
    )
    empty_patches = make_input_df(spark, "centre_patches")
    safe_patches = (
        propose_patches(rows, empty_patches)
        .where("name_is_safe")
        .select(*empty_patches.columns)
    )

    registers = Registers(spark, lambda name: make_input_df(spark, name))
    cleaned = registers.replacing(centre_rows=rows, centre_patches=safe_patches).centres
    assert [row.capacity for row in sorted(cleaned.collect())] == [
        *(centre["capacity"] for centre in valid_centres),
        shifted["capacity"] if sound_names else "777",
    ]


def make_colocated_centres(rng, count):
    """Generate centres that have only a random name and shared location and contact fields."""
    building = make_valid_centre(rng) | {"email_text": f"casa{count}@uno.example"}
    shared_fields = (
        "province_code",
        "department",
        "address",
        "phone_area",
        "phone",
        "email_text",
    )
    names = ("".join(rng.choices("abcdefghilmnoprstu", k=12)) for _ in range(count))
    return [
        {field: building[field] for field in shared_fields} | {"centre_name": name}
        for name in names
    ]


def add_name_typo(centre):
    """Return the record with a synthetic typo in its name."""
    return centre | {"centre_name": f"x{centre['centre_name'][1:]}"}
