"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
from collections import Counter
from itertools import product

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    split,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

import corpus_pipeline
from comarca.llm import line_dedup, linking, queries
from comarca.llm.documents import read_corpus_table
from comarca.llm.line_dedup import (
    LineSimilarity,
    drop_repeated_lines,
    find_repeated_lines,
)
from comarca.llm.simhash import with_fingerprints
from comarca.llm.word_edits import (
    WORD_PATTERN,
    are_similar,
    is_within_edit_distance,
    with_word_bitmaps,
)
from comarca.session import with_settings
from comarca.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    prose,
    with_edge_case_ids,
)
from tests.support.plans import count_shuffled_rows

EXHAUSTIVE = LineSimilarity(exhaustive=True)


def words_of(line):
    return tuple(regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower()))


def word_edits(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_line_dedup(rows, percent=80):
    lines = sorted(
        {words_of(line) for _, text in rows for line in (text or "").split("\n")}
    )

    def are_near_duplicates(left, right):
        max_edits = max(len(left), len(right)) * (100 - percent) // 100
        return (
            abs(len(left) - len(right)) <= max_edits
            and word_edits(left, right) <= max_edits
        )

    group_by_line = dict(zip(lines, brute_force_components(lines, are_near_duplicates)))
    seen = set()
    results = Counter()
    for doc_id, text in rows:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            group = group_by_line[words_of(line)]
            if words_of(line) and group in seen:
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.add(group)
        results[doc_id, tuple(removed_indices), text and "\n".join(retained_lines)] += 1
    assert len(seen) < len(lines) - 50
    return results


def make_edge_case_rows():
    rng = random.Random(4)
    originals = [prose(rng, length) for length in (3, 5, 12, 40, 70, 150)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(3))
        for _ in range(220)
    ]
    lines += [" ".join(rng.sample(originals[3].split(), 40)) for _ in range(25)]
    lines += [originals[2].upper() + "!\r", "", "---", "", "---"]
    lines += [prose(rng, 9) for _ in range(50)]
    rng.shuffle(lines)
    return with_edge_case_ids(
        [*("\n".join(lines[n::60]) for n in range(60)), *EDGE_CASE_TEXTS]
    )


def count_removed_lines(results):
    return Counter(
        (doc_id, line_index) for doc_id, removed, _ in results for line_index in removed
    )


def test_fingerprint_search_has_high_recall_and_no_false_positives(split_spark):
    rows = make_edge_case_rows()
    actual = count_removed_lines(
        find_repeated_lines(documents(split_spark, rows)).collect()
    )
    expected = count_removed_lines(brute_force_line_dedup(rows).elements())
    assert actual <= expected
    assert actual.total() >= 0.95 * expected.total()


def test_near_duplicate_recall_is_at_least_90_percent_on_sample(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir)
    texts = dict(docs.select("doc_id", "text").collect())
    results = queries.repeated_lines(spark, sample_dir).collect()
    seen, exact_duplicates = set(), Counter()
    for doc_id, removed, text in sorted(results):
        lines = texts[doc_id].split("\n")
        assert text == "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        for line_index, words in enumerate(map(words_of, lines)):
            exact_duplicates[doc_id, line_index] = bool(words) and words in seen
            seen.add(words)
    actual = count_removed_lines(results)
    expected = count_removed_lines(find_repeated_lines(docs, EXHAUSTIVE).collect())
    assert exact_duplicates < actual <= expected
    assert (actual - exact_duplicates).total() >= 0.9 * (
        expected - exact_duplicates
    ).total()


def test_recall_is_at_least_90_percent_across_lengths_and_similarities(spark):
    rng = random.Random(10)
    originals = [
        prose(rng, size) for size in (8, 15, 30, 60, 120, 400) for _ in range(200)
    ]
    variants = (
        apply_random_edits(rng, line, rng.randint(1, len(line.split()) // 5))
        for line in originals
    )
    docs = documents(spark, enumerate(map("\n".join, zip(originals, variants))))
    assert count_removed_lines(
        find_repeated_lines(docs).collect()
    ).total() >= 0.9 * len(originals)


def test_shuffle_size_is_linear_for_large_group_with_many_outliers(spark, monkeypatch):
    monkeypatch.setattr(linking, "ENTRIES_PER_LEADER", 1000)
    rng = random.Random(11)
    original = prose(rng, 50)
    lines = [
        original,
        *(
            apply_random_edits(rng, original, edits)
            for edits in [2] * 3000 + [16] * 3000
        ),
    ]

    def run_dedup():
        actual = count_removed_lines(
            find_repeated_lines(documents(spark, enumerate(lines))).collect()
        )
        assert actual.keys() >= {(n, 0) for n in range(1, 3001)}

    assert count_shuffled_rows(spark, run_dedup) < 100 * len(lines)


@pytest.fixture
def one_fingerprint(monkeypatch):
    def with_constant_fingerprint(lines, blocks):
        fingerprint = array_repeat(F.size("hashes").cast("bigint") * 0, blocks)
        return lines.withColumn("fingerprint", fingerprint).drop("hashes")

    monkeypatch.setattr(
        "comarca.llm.simhash.with_fingerprints", with_constant_fingerprint
    )


@pytest.mark.usefixtures("one_fingerprint")
@pytest.mark.parametrize("cell_size", [500, 2])
def test_matches_brute_force_when_all_fingerprints_collide(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr("comarca.operators.joins.ROWS_PER_TILE_SIDE", 40)
    monkeypatch.setattr(linking, "ENTRIES_PER_LEADER", cell_size)
    rng = random.Random(13)
    original = prose(rng, 20)
    unrelated_lines = [prose(rng, rng.randint(10, 30)) for _ in range(40)]
    lines = [
        apply_random_edits(rng, original, edits)
        for edits in range(8)
        for _ in range(15)
    ]
    lines += [
        *unrelated_lines,
        *(apply_random_edits(rng, line, 2) for line in unrelated_lines),
    ]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    results = find_repeated_lines(documents(spark, rows)).collect()
    actual = Counter(
        (doc_id, tuple(removed), text) for doc_id, removed, text in results
    )
    assert actual == brute_force_line_dedup(rows)


@pytest.mark.parametrize("symbols", [3, 400])
def test_word_hash_collisions_cause_no_false_positives(spark, monkeypatch, symbols):
    def hash_with_collisions(words):
        return transform(words, lambda word: pmod(xxhash64(word), symbols))

    monkeypatch.setattr("comarca.llm.word_edits._hashed", hash_with_collisions)
    rng = random.Random(12)
    lines = [prose(rng, size) for size in (5, 10, 20, 40, 200) for _ in range(30)]
    pairs = [
        (line, apply_random_edits(rng, line, len(line.split()) // 5 + rng.randrange(3)))
        for line in lines
    ]
    df = create_literal_df(spark, pairs, "one string, other string")
    word_arrays = (split(column, " ") for column in df.columns)
    for left, right, is_similar in df.withColumn(
        "found", are_similar(*word_arrays, 80)
    ).collect():
        max_edits = max(len(left.split()), len(right.split())) // 5
        assert is_similar == (word_edits(left.split(), right.split()) <= max_edits)


def test_exhaustive_search_matches_brute_force_with_edge_case_rows(split_spark):
    rows = make_edge_case_rows()
    results = find_repeated_lines(documents(split_spark, rows), EXHAUSTIVE).collect()
    actual = Counter(
        (doc_id, tuple(removed), text) for doc_id, removed, text in results
    )
    assert actual == brute_force_line_dedup(rows)


def test_removes_variants_at_edit_threshold_but_not_beyond(spark):
    texts, expected = [], []
    for size, edit_type, extra_edits in product(
        [*range(4, 42), 57, 200], ("swap", "add", "drop"), (0, 1)
    ):
        # Use synthetic words and spread the edits evenly so that no long run stays intact.
        words = [f"w{len(texts)}x{n}" for n in range(size)]
        variant = list(words)
        edits = size // (4 if edit_type == "add" else 5) + extra_edits
        for n in reversed(range(edits)):
            pos = (2 * n + 1) * size // (2 * edits)
            variant[pos : pos + 1] = {
                "swap": ["new"],
                "add": ["new", words[pos]],
                "drop": [],
            }[edit_type]
        texts.append(f"{' '.join(words)}\n{' '.join(variant)}")
        expected.append([] if extra_edits else [1])
    result_df = find_repeated_lines(documents(spark, enumerate(texts)), EXHAUSTIVE)
    assert [row.removed_lines for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize("percent", [65, 80, 90])
def test_exhaustive_search_matches_brute_force_with_small_vocabulary(spark, percent):
    rng = random.Random(9)
    lines = []
    for size in range(4, 44):
        words = rng.choices("abcde", k=size)
        for _ in range(5):
            lines.append(" ".join(words))
            for _ in range(max(size * (100 - percent) // 100, 1)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = rng.choices(
                    "abcde", k=rng.choice([0, 1, 1])
                )
    rows = list(enumerate(rng.sample(lines, len(lines))))
    similarity = LineSimilarity(percent, exhaustive=True)
    results = find_repeated_lines(documents(spark, rows), similarity).collect()
    actual = Counter(
        (doc_id, tuple(removed), text) for doc_id, removed, text in results
    )
    assert actual == brute_force_line_dedup(rows, percent)


def test_drops_emptied_documents_and_compares_long_lines_in_full(spark):
    rng = random.Random(5)
    long_line = prose(rng, 60_000)
    texts = [
        f"Home | About\n{long_line}",
        "home about\n\n",
        f"news\n{apply_random_edits(rng, long_line, 3)}\nHOME, ABOUT",
        "\n".join(["again", "-"] * 30_000),
        None,
    ]
    docs = documents(spark, enumerate(texts)).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(
        deduped_df.select("doc_id", "text", "n_chars", "removed").collect()
    ) == [
        (0, texts[0], -1, "own"),
        (2, "news", 4, "own"),
        (3, "again" + "\n-" * 30_000, 60_005, "own"),
        (4, None, -1, "own"),
    ]


def test_long_lines_match_when_shifted_but_not_when_permuted(spark):
    rng = random.Random(7)
    words = prose(rng, 300_000).split()
    lines = [words, prose(rng, 20).split() + words, rng.sample(words, len(words))]
    result_df = find_repeated_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert dict(result_df.select("doc_id", "removed_lines").collect()) == {
        0: [],
        1: [0],
        2: [],
    }


def test_edit_distance_fast_paths_match_reference(spark):
    rng = random.Random(8)
    alphabet = "abcdefgh\U00010000\U0010ffff"
    pairs = []
    for length in [*range(1, 40), *[250] * 30]:
        left = rng.choices(alphabet, k=length)
        right = rng.choices(alphabet, k=rng.randrange(length // 5 + 1)) + left
        for _ in range(rng.randrange(length // 2 + 1)):
            pos = rng.randrange(len(right))
            right[pos : pos + 1] = rng.choices(alphabet, k=rng.randrange(3))
        distance = word_edits(left, right)
        limits = {0, distance // 3, max(distance - 1, 0), distance, 2 * distance}
        pairs += [
            ("".join(left), "".join(right), limit, distance <= limit)
            for limit in limits
        ]
    df = create_literal_df(
        spark, pairs, "one string, other string, allowed int, expected boolean"
    )
    is_within_limit = is_within_edit_distance(df.one, df.other, df.allowed)
    assert df.where(~is_within_limit.eqNullSafe(df.expected)).collect() == []


def test_fingerprint_block_is_bitwise_majority_of_sampled_hashes(spark):
    def compute_block(hashes, block_index):
        ring_position = (2 * block_index + 1) * 2**63 // 12 - 2**63
        ring = sorted(
            set(hashes), key=lambda word_hash: (word_hash - ring_position) % 2**64
        )
        sampled_hashes = (3 * ring)[: 3 if len(ring) < 6 + block_index else 5]
        bit_counts = (
            sum(word_hash >> bit & 1 for word_hash in sampled_hashes)
            for bit in range(64)
        )
        return sum(
            (2 * count > len(sampled_hashes)) << bit
            for bit, count in enumerate(bit_counts)
        )

    rng = random.Random(6)
    word_hashes = [rng.getrandbits(64) - 2**63 for _ in range(90)]
    rows = [(rng.choices(word_hashes, k=size),) for size in range(1, 150)]
    results = with_fingerprints(
        create_literal_df(spark, rows, "hashes array<bigint>"), 12
    ).collect()
    assert [[bits % 2**64 for bits in row.fingerprint] for row in results] == [
        [compute_block(hashes, block_index) for block_index in range(12)]
        for (hashes,) in rows
    ]


@pytest.mark.usefixtures("one_fingerprint")
def test_pipeline_drops_all_variants_when_all_fingerprints_collide(spark):
    rng = random.Random(14)
    originals = [prose(rng, 20) for _ in range(40)]
    docs = documents(
        spark,
        enumerate(
            [*originals, *(apply_random_edits(rng, line, 2) for line in originals)]
        ),
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert sorted(deduped_df.select("doc_id", "text").collect()) == list(
        enumerate(originals)
    )


def test_pipeline_drops_all_variants_sharing_a_fingerprint_block_with_original(spark):
    def get_sampled_words(words, block):
        ring_position = (2 * block + 1) * 2**63 // 12 - 2**63
        return sorted(
            words, key=lambda word: (xxh64_intdigest(word, 42) - ring_position) % 2**64
        )[:5]

    def make_variant(words, intact_block):
        dropped_words = {
            word for block in range(12) for word in get_sampled_words(words, block)
        }
        dropped_words -= set(get_sampled_words(words, intact_block))
        return [word for word in words if word not in dropped_words]

    rng = random.Random(15)
    originals = [
        list(dict.fromkeys(prose(rng, 400).encode().split()))[:300] for _ in range(12)
    ]
    variants = [make_variant(words, block) for block, words in enumerate(originals)]
    rows = list(
        enumerate(b" ".join(words).decode() for words in [*originals, *variants])
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, rows), ""
    )
    assert sorted(deduped_df.select("doc_id", "text").collect()) == rows[:12]


def test_word_bitmap_sets_bit_for_each_hash_prefix(spark):
    rng = random.Random(16)
    word_hashes = [
        n * 2**61 + offset for n in range(-4, 4) for offset in (0, 1, 2**61 - 1)
    ]
    word_hashes += [rng.getrandbits(64) - 2**63 for _ in range(100)]
    rows = [
        (sorted(rng.sample(word_hashes, size)),) for size in range(1, len(word_hashes))
    ]
    results = with_word_bitmaps(
        create_literal_df(spark, rows, "vocabulary array<bigint>")
    ).collect()
    assert [
        sum(bits % 2**64 << 64 * n for n, bits in enumerate(row)) for row in results
    ] == [
        sum({1 << (word_hash + 2**63 >> 55) for word_hash in hashes})
        for (hashes,) in rows
    ]


@pytest.mark.usefixtures("one_fingerprint")
@pytest.mark.parametrize("strangers", [1, 60, 700])
def test_does_not_fetch_words_for_dissimilar_lines_sharing_a_block(
    split_spark, monkeypatch, strangers
):
    fetch_lines = line_dedup._fetch_lines
    fetched_ids = set()

    def fetch_lines_spy(rows, locations):
        fetched_ids.update(location.row_id for location in locations.collect())
        return fetch_lines(rows, locations)

    monkeypatch.setattr(line_dedup, "_fetch_lines", fetch_lines_spy)
    rng = random.Random(17)
    lines = [prose(rng, 30) for _ in range(strangers + 1)]
    docs = documents(
        split_spark, enumerate([*lines, apply_random_edits(rng, lines[1], 3)])
    )
    assert count_removed_lines(find_repeated_lines(docs).collect()) == {
        (len(lines), 0): 1
    }
    assert fetched_ids == {1, len(lines)}


def test_tokenize_words_matches_per_word_regex_extraction(spark):
    # Synthetic lines: every character in and around words, plus a long line of alternating scripts.
    chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    lines = [
        "".join(f"{char}a{char}  {char} " for char in chars[n::50]) for n in range(50)
    ]
    lines += ["", " ", "--", " Two  words, ", "aя é" * 50_000]
    df = create_literal_df(spark, [(line,) for line in lines], "line string")
    expected = regexp_extract_all(lower("line"), lit(WORD_PATTERN), 0)
    assert df.where(line_dedup.tokenize_words(df.line) == expected).count() == len(
        lines
    )


def test_huge_method_limit_is_lowered_for_jit_compilation_and_restored(
    spark, monkeypatch
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []

    def neighbour_groups_spy(*args):
        observed_limits.append(int(spark.conf.get(config_key)))
        return linking.neighbour_groups(*args)

    monkeypatch.setattr(line_dedup, "neighbour_groups", neighbour_groups_spy)
    docs = documents(spark, enumerate(["a b c d e f\n--", "--\nA b c d e f\ng h"]))
    with with_settings(spark, {config_key: "65535"}):
        assert count_removed_lines(find_repeated_lines(docs).collect()) == {(1, 1): 1}
        assert spark.conf.get(config_key) == "65535"
    assert observed_limits == [8000]
