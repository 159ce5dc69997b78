"""End-to-end tests for the corpus jobs and pipeline, run against a data directory."""

import random
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from comarca.llm import queries, specs
from comarca.llm.__main__ import JOBS, main
from comarca.sources.tables import create_literal_df
from tests.llm.corpus import documents, junk, prose, vocabulary_path
from tests.support.frames import assert_same_records, records, read_input_records

SQL_SPECS = {
    "near_duplicates": specs.NEAR_DUPLICATES_SQL,
    "nearest_embeddings": specs.NEAREST_EMBEDDINGS_SQL,
    "exact_duplicates": specs.EXACT_DUPLICATES_SQL,
    "embedding_clusters": specs.EMBEDDING_CLUSTERS_SQL,
    "benchmark_matches": specs.BENCHMARK_MATCHES_SQL,
}


def write_data_folder(spark, folder, rows=(), labels=()):
    vocabulary_path("word_bpe_49k.json")
    null_string = lit(None).cast("string")
    metadata = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("bigint"),
    }
    tables = {
        "documents": documents(spark, rows).withColumns(metadata),
        "labels": create_literal_df(spark, labels, "doc_id bigint, quality int"),
        "embeddings": create_literal_df(
            spark, [], "vec_id bigint, embedding array<float>"
        ),
        "pages": create_literal_df(
            spark, [], "page_id bigint, url string, html string"
        ),
        "benchmark": create_literal_df(spark, [], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("name", SQL_SPECS)
def test_job_matches_sql_spec(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        result = connection.sql(SQL_SPECS[name])
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_records(records(JOBS[name](spark, sample_dir)), expected)


def test_quality_predictions_are_accurate_on_held_out_sample_documents(
    spark, sample_dir
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input_records(sample_dir, "labels")
    }
    scored_rows = queries.quality_scores(spark, sample_dir).where("held_out").collect()
    correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in read_input_records(sample_dir, "documents")
    }


def test_bpe_round_trip_digests_match_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(
    spark, sample_dir, sample_texts
):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in rows:
        content = sample_texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, crc32(content))
        assert (row.law, row.grown_shard) == ("bytes", None)
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_content[content].add(row.shard)
    assert {len(shard_ids) for shard_ids in shards_by_content.values()} == {1}
    for shard in range(40):
        assert abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max(
            row.size for row in rows
        )
        assert sorted(slots_by_shard[shard]) == list(range(len(slots_by_shard[shard])))


def test_packed_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_dir, sample_texts
):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(sample_texts, encodings)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(struct.pack(f"<{piece.length}I", *token_ids))
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values())
        <= 2048
        < 1.02 * sequence_lengths.total() / len(sequence_lengths)
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_empty_results(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).collect() == []


def test_pipeline_handles_empty_input(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(24)
    rows = [(n, (prose if n % 3 else junk)(rng, 150)) for n in range(150)]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (n, 1) for n in range(150, 160)
    ]
    rows += [(n, rng.choice([None, ""])) for n in range(150, 160)]
    unique_text = prose(rng, 100)
    words = rows[2][1].split()
    rewrapped_text = "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, 150, 10)
    )
    rows += [
        (200, f"{unique_text}\n{rows[1][1]}"),
        (201, rewrapped_text),
        (202, rows[4][1]),
        rows[5],
    ]
    long_text = "\n".join(prose(rng, size) for size in [30_000, *[20] * 3000])
    rows += [
        (None, " ".join(reversed(unique_text.split()))),
        (203, long_text),
        (204, long_text),
    ]

    pieces = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows, labels)
    ).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert (
        len(pieces)
        == len(token_counts) + token_counts[203] // 2048
        > len(token_counts) + 40
    )
    assert token_counts.keys() == {n for n, quality in labels if quality} | {
        200,
        203,
        None,
    }
    assert token_counts[200] == token_counts[None]


def test_cli_writes_result(spark, empty_corpus, tmp_path):
    main(["license_scan", "--data", empty_corpus, "--out", str(tmp_path / "out")])
    assert "licenses" in spark.read.parquet(str(tmp_path / "out")).columns


def test_cli_does_not_overwrite_existing_table(spark, empty_corpus, tmp_path):
    table_path = str(tmp_path / "table")
    spark.range(3).write.parquet(table_path)
    with pytest.raises(SystemExit):
        main(["license_scan", "--data", empty_corpus, "--out", table_path])
    assert spark.read.parquet(table_path).count() == 3
