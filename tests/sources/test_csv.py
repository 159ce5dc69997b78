"""Tests for CSV parsing and writing. The malformed files are synthetic."""

import random
from collections import Counter
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from comarca.sources import delivered, large_csv
from comarca.sources.csv_files import decode_csv_files, scan_csv
from comarca.sources.large_csv import decode_csv_lines
from comarca.sources.sinks import read_csv_output, sink_csv
from comarca.sources.tables import create_literal_df
from comarca.storage import checkpoint
from tests.support.files import csv_bytes, read_csv_folder

HEADERS = {"name": "Nombre", "mail": "Mail "}

FILES = {
    "other order": (b"x,Mail ,Nombre\r\n1,m,n\r\n", [(1, "n", "m", None)]),
    "byte order mark": (b'\xef\xbb\xbf"Nombre"\nn', [(1, "n", None, None)]),
    "repeated header": (b"Nombre,Mail,Nombre\na,b,c\n", [(1, "a", None, None)]),
    "empty lines": (
        b"\nNombre\n\na\r\n\r\n \n",
        [(1, "a", None, None), (2, " ", None, None)],
    ),
    "null tokens": (
        b'Nombre,Mail \n"NA", NA\n""\n',
        [(1, None, " NA", None), (2, None, None, None)],
    ),
    "quotes": (
        b'Nombre,Mail \n"a,""b""\r\n\nc",5" x\n',
        [(1, 'a,"b"\r\n\nc', '5" x', None)],
    ),
    "lone carriage return": (b"Nombre\na\rb\n", [(1, "a\rb", None, None)]),
    "short and long": (
        b"Nombre,Mail \na,b,\nc\n",
        [(1, "a", "b", "more cells than the header"), (2, "c", None, None)],
    ),
    "header only": (b"Nombre\n", []),
    "nothing": (b"", []),
    "not utf-8": (b"Nombre\na\nPe\xf1a\n", [(None, None, None, "not valid UTF-8")]),
    "open quote": (b'Nombre\na\n"b""\n', [(None, None, None, "ends inside quotes")]),
}


def decode(spark, content):
    files = create_literal_df(
        spark, [("f.csv", content)], "file_name string, content binary"
    )
    return (
        decode_csv_files(files, HEADERS).drop("source_file").orderBy("row_no").collect()
    )


@pytest.mark.parametrize("case", FILES)
def test_decoding(spark, case):
    content, expected = FILES[case]
    assert decode(spark, content) == expected


cell = st.text('a ñ,"\r\n\\🎭', min_size=1, max_size=6)


@given(st.lists(st.tuples(cell, cell), min_size=30))
def test_decoding_round_trips_standard_writer_output(spark, rows):
    decoded = decode(spark, csv_bytes([HEADERS.values(), *rows]))
    assert decoded == [(n, *row, None) for n, row in enumerate(rows, 1)]


def test_large_cells_and_records_are_not_truncated(spark):
    notes = 'a "quote",\n' * 50_000
    content = csv_bytes([["x"] * 20_000 + ["Nombre"], [""] * 20_000 + [notes]])
    assert decode(spark, content) == [(1, notes, None, None)]


def test_single_file_records_are_distributed_across_partitions(split_spark):
    content = csv_bytes([["Nombre"], *[["a"]] * 400])
    files = create_literal_df(
        split_spark, [("f.csv", content)], "file_name string, content binary"
    )
    partition_sizes = Counter(
        decode_csv_files(files, HEADERS).select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 400
    assert max(partition_sizes.values()) < 150


def test_split_decoding_matches_whole_file_decoding(split_spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    contents = {name: content for name, (content, _) in FILES.items()}
    for n in range(40):
        random_text = "".join(rng.choices('aañ,,""\r\n\n', k=rng.randrange(300)))
        contents[f"soup+{n}%"] = f"Nombre,Mail ,x\n{random_text}".encode()
    (tmp_path / "centres").mkdir()
    for name, content in contents.items():
        (tmp_path / "centres" / name).write_bytes(content)
    make_source = partial(delivered.SourceFiles, split_spark, str(tmp_path), "centres")
    expected = Counter(decode_csv_files(make_source().whole(), HEADERS).collect())

    monkeypatch.setattr(delivered, "LARGE_CSV_BYTES", 0)
    split_spark.conf.set("spark.sql.files.maxPartitionBytes", 64)
    lines = checkpoint(make_source().large_lines())
    split_spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines.rdd.getNumPartitions() > 2 * len(contents)
    assert Counter(decode_csv_lines(lines, HEADERS).collect()) == expected


def test_oversized_record_rejects_row_and_oversized_header_rejects_file(
    spark, monkeypatch
):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 100)
    oversized_record = ['"a', *["b"] * 60, 'c"']
    files = {
        "body": [
            "Nombre",
            "first",
            *oversized_record,
            '"still',
            'here"',
            "x" * 200,
            "last",
        ],
        "header": [*oversized_record, "lost"],
        "unclosed": ["Nombre", *oversized_record, '"open'],
    }
    rows = [(name, *line) for name, lines in files.items() for line in enumerate(lines)]
    lines = create_literal_df(
        spark, rows, "source_file string, position int, line string"
    )
    assert sorted(decode_csv_lines(lines, HEADERS).drop("mail").collect()) == [
        ("body", 1, "first", None),
        ("body", 2, None, large_csv.OVERSIZED_RECORD),
        ("body", 3, "still\nhere", None),
        ("body", 4, None, large_csv.OVERSIZED_RECORD),
        ("body", 5, "last", None),
        ("header", None, None, large_csv.OVERSIZED_RECORD),
        ("unclosed", None, None, "ends inside quotes"),
    ]


def test_scan_reads_text_without_inferring_types(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes(csv_bytes([["C. P.", "Mail "], ["06", 'a\n"b"']]))
    assert scan_csv(spark, str(tmp_path)).first().asDict() == {
        "C. P.": "06",
        "Mail ": 'a\n"b"',
    }


@pytest.mark.parametrize("broken_lines", [[], ["a\nb", "a\r\nb", "a\n\nb"]])
def test_written_values_round_trip(spark, tmp_path, broken_lines):
    values = [
        *broken_lines,
        "z\r",
        " x ",
        "",
        None,
        'q"q',
        '"',
        "a,b",
        "#x",
        "b\\",
        "NA",
        "ñ🎭",
    ]
    rows = [(value, n, value) for n, value in enumerate(values)]
    schema = "first string, n bigint, last string"
    sink_csv(create_literal_df(spark, rows, schema), str(tmp_path))

    assert set(read_csv_output(spark, str(tmp_path), schema).collect()) == set(rows)
    header, written_rows = read_csv_folder(tmp_path)
    assert header == ["first", "n", "last"]
    assert written_rows == [
        [value or "", str(n), value or ""] for n, value in enumerate(values)
    ]


@pytest.mark.parametrize(("value", "field"), [(" x", b" x"), ("x\ny", b'"x\ny"')])
def test_dialect(spark, tmp_path, value, field):
    df = spark.range(1).select("id", lit(None).cast("string"), lit(value))
    sink_csv(df.toDF("id", "a,b", "c.d").coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("part-*")
    assert part_file.suffix == ".csv"
    assert part_file.read_bytes() == b'id,"a,b",c.d\r\n0,,' + field + b"\r\n"


def test_overwrite_with_empty_dataframe_leaves_only_header(spark, tmp_path):
    sink_csv(spark.range(20), str(tmp_path))
    sink_csv(spark.range(0), str(tmp_path))
    assert read_csv_folder(tmp_path) == (["id"], [])
