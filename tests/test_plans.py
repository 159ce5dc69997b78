"""Tests for scans and shuffles in physical plans.

Plan scalability is checked by every test that simulates large inputs.
"""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from comarca.plans.cleaning.jobs import clean_schools
from comarca.plans.model.jobs import build_schools
from comarca.plans.model.models import MODEL_SCHEMAS
from comarca.plans.reports.jobs import level_coverage
from comarca.plans.runs.jobs import export_model, full_run_from_files
from comarca.session import with_settings
from tests.support.plans import counted_scans, only_scalable_plans, physical_plan


def test_clean_schools_does_not_shuffle(spark, awkward_dir):
    plan = physical_plan(clean_schools(spark, awkward_dir))
    assert not re.search(r"\bExchange", plan)


def test_clean_schools_uses_single_codegen_stage(spark, awkward_dir):
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(clean_schools(spark, awkward_dir))
    *operators, _ = plan.partition("FileScan")[0].split("\n")
    codegen_stages = [
        re.match(r"[ :+-]*\*\((\d+)\)", operator) for operator in operators
    ]
    assert all(codegen_stages)
    assert len({stage[1] for stage in codegen_stages}) == 1


def test_build_schools_reads_five_columns_and_shuffles_once(spark, awkward_dir):
    plan = physical_plan(build_schools(spark, awkward_dir))
    assert (
        "FileScan parquet [province,school_code,school_name,department,mainstream]"
        in re.sub(r"#\d+", "", plan)
    )
    plan_after_scan = plan.partition("FileScan")[0]
    assert len(re.findall(r"\bExchange", plan_after_scan)) == 1


def test_scalability_check_rejects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(0, 10, 1, 2)
    numbered_df = df.select(row_number().over(Window.orderBy(desc("id"))))
    with only_scalable_plans():
        assert df.agg(F.sum("id")).collect() == [(45,)]
        for unscalable_df in (df.crossJoin(df), numbered_df):
            with pytest.raises(AssertionError):
                unscalable_df.collect()


def test_build_schools_scans_schools_twice_without_auto_broadcast(
    split_spark, awkward_dir
):
    with counted_scans(split_spark) as scans:
        build_schools(split_spark, awkward_dir).collect()
    assert scans["school_rows.parquet"] == 2


def test_export_scans_raw_tables_at_most_three_times_without_auto_broadcast(
    split_spark, awkward_dir
):
    with counted_scans(split_spark) as scans:
        export_model(split_spark, awkward_dir)
    assert all(
        0 < scans[f"{source}_rows.parquet"] <= 3
        for source in ("school", "centre", "census")
    )


def test_level_coverage_scans_schools_once(spark, awkward_dir):
    with counted_scans(spark) as scans:
        level_coverage(spark, awkward_dir)
    assert scans["school_rows.parquet"] == 1


def test_full_run_scans_model_tables_at_most_twice(spark, awkward_dir):
    with counted_scans(spark) as scans:
        full_run_from_files(spark, awkward_dir)
    assert 0 < max(scans[name] for name in MODEL_SCHEMAS) <= 2
