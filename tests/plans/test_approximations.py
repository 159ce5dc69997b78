"""Tests that sketches, samples and searches stay within their documented error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from comarca.functions.emails import EMAIL_PATTERN
from comarca.plans.analysis import jobs as analysis
from comarca.plans.quality import jobs as quality
from comarca.plans.quality.profile import approx_distinct_contacts, frequent_email_hosts
from tests.support.awkward import MISSING_VALUES
from tests.support.frames import run_sql_spec, read_input_records
from tests.support.geometry import assert_cluster_quality, assert_nearest_neighbours


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def number(cell):
    return (
        float(cell)
        if re.fullmatch(r" *-?[0-9]{1,15}(\.[0-9]+)? *", cell or "")
        else 0.0
    )


def is_valid_id(cell):
    return number(cell) > 0 and number(cell).is_integer()


def marked(cell):
    return "s/d" if cell in MISSING_VALUES else cell


def addresses(row):
    return [
        email.lower() for email in re.findall(EMAIL_PATTERN, row["email_text"] or "")
    ]


def test_approx_distinct_contacts_are_within_tolerance(spark, data_dir):
    rows_by_area = defaultdict(list)
    for row in read_input_records(data_dir, "school_rows"):
        rows_by_area["country", "all"].append(row)
        rows_by_area["province", marked(row["province"])].append(row)
    estimates = quality.approx_distinct_contacts(spark, data_dir).collect()
    assert sorted(estimate[:2] for estimate in estimates) == sorted(rows_by_area)
    for estimate in estimates:
        rows = rows_by_area[estimate[:2]]
        schools = {
            number(row["school_code"])
            for row in rows
            if is_valid_id(row["school_code"])
        }
        emails = {email for row in rows for email in addresses(row)}
        assert estimate.row_count == len(rows)
        assert estimate[3:] == pytest.approx((len(schools), len(emails)), rel=0.02)


def test_sketches_are_merged_across_partitions(split_spark):
    # Synthetic email addresses: half the partitions have none, and the others overlap.
    df = split_spark.range(0, 600, 1, 6).selectExpr(
        "'Sur' AS province",
        "string(id % 150 + 1) AS school_code",
        "if(id < 300, concat('a', id % 120, '@h', id % 2, '.example'), NULL) AS email_text",
    )
    assert sorted(approx_distinct_contacts(df).collect()) == [
        ("country", "all", 600, 150, 120),
        ("province", "Sur", 600, 150, 120),
    ]
    assert dict(frequent_email_hosts(df).collect()) == {
        "h0.example": 150,
        "h1.example": 150,
    }


def test_capacity_quantiles_are_within_rank_tolerance(spark, data_dir):
    capacities = defaultdict(list)
    for row in read_input_records(data_dir, "centre_rows"):
        if is_valid_id(row["province_code"]) and number(row["capacity"]) > 0:
            capacities[number(row["province_code"])].append(number(row["capacity"]))
    estimates = quality.approx_capacity_quantiles(spark, data_dir).collect()
    assert dict(row[:2] for row in estimates) == {
        p: len(c) for p, c in capacities.items()
    }
    for province, n, *quantiles in estimates:
        values = sorted(capacities[province])
        for p, value in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1


def test_frequent_host_counts_are_within_tolerance(spark, data_dir):
    rows = read_input_records(data_dir, "school_rows")
    host_counts = Counter(
        email.partition("@")[2] for row in rows for email in addresses(row)
    )
    estimates = dict(quality.frequent_email_hosts(spark, data_dir).collect())
    tolerance = host_counts.total() / 1000
    assert estimates.keys() >= {
        host for host, count in host_counts.items() if count >= 2 * tolerance
    }
    assert all(
        host_counts[host] >= tolerance >= abs(host_counts[host] - count)
        for host, count in estimates.items()
    )


def test_finds_frequent_hosts_when_cardinality_exceeds_sketch_capacity(spark):
    # Synthetic email addresses: 0.2% share one host, and the rest each have a unique host.
    email_expr = "concat('a@h', if(id % 500 = 0, 0, id), '.example') AS email_text"
    ((host, count),) = frequent_email_hosts(
        spark.range(1_000_000).selectExpr(email_expr)
    ).collect()
    assert (host, count) == ("h0.example", pytest.approx(2_000, abs=500))


def test_audit_sample_meets_stratum_quotas(spark, data_dir):
    strata = {
        (row["source_file"], row["row_no"]): (
            marked(row["province"]),
            marked(row["sector"]),
        )
        for row in read_input_records(data_dir, "school_rows")
    }
    sample = quality.school_audit_sample(spark, data_dir).collect()
    quotas = {
        stratum: math.ceil(size / 100)
        for stratum, size in Counter(strata.values()).items()
    }
    assert all(strata[row[:2]] == row[2:4] for row in sample)
    assert Counter(row[2:4] for row in set(sample)) == quotas
    assert sum(row.weight for row in sample) == pytest.approx(len(strata))


def test_nearest_centre_matches_brute_force(spark, data_dir):
    points = {
        (row["source_file"], row["row_no"]): (
            number(row["latitude"]),
            number(row["longitude"]),
        )
        for row in read_input_records(data_dir, "centre_rows")
    }
    valid_points = {
        key: p
        for key, p in points.items()
        if 0 < abs(p[0]) <= 90 and 0 < abs(p[1]) <= 180
    }
    result = analysis.nearest_centre(spark, data_dir).collect()
    assert_nearest_neighbours(
        valid_points, [(row[:2], row[3:], row.distance_km) for row in result]
    )


def test_age_clusters_meet_quality_criteria(spark, data_dir):
    age_bands = defaultdict(lambda: [0] * 5)
    for row in run_sql_spec("build_population", data_dir):
        age_bands[row["department_id"]][
            bisect_right([6, 19, 40, 65], row["age"])
        ] += row["population"]
    profiles = {
        key: [n / sum(counts) for n in counts]
        for key, counts in age_bands.items()
        if any(counts)
    }
    assert_cluster_quality(
        profiles, analysis.cluster_departments_by_age(spark, data_dir).collect()
    )
