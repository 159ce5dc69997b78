"""Exact word-level edit distance checks between lines, built from column expressions.

Spark's Levenshtein distance is character-based, so each word is first encoded as one character.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    bit_count,
    bitwise_not,
    call_function,
    concat,
    concat_ws,
    decode,
    equal_null,
    expr,
    greatest,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from comarca.llm.expressions import integer_divide, bind_once

# Matches letters, decimal digits and combining marks. Listing a-z first speeds up matching.
WORD_PATTERN = r"[a-z\p{LD}\p{M}]+"

# Matches a sequence of words and spaces. Java tests a Latin-1 character class with a single lookup,
# and repeats a possessive group without recursion, regardless of line length.
_LATIN1_WORD_CHARS = "".join(
    char for char in map(chr, range(256)) if char.islower() or char.isdecimal()
)
_PHRASE_PATTERN = rf"(?:[ {_LATIN1_WORD_CHARS}]+|[\p{{LD}}\p{{M}}]+)++"

# Words are encoded as code points that all have five hexadecimal digits.
_FIRST_SYMBOL, _SYMBOLS = 0x10000, 0xF0000
_CHUNK_LENGTHS = (32, 128, 512, 2048, 8192)

# The top bits of a word's hash select its symbol, and the top bits of those its bitmap position.
_SYMBOL_BITS, _MARK_BITS = 19, 9
BITMAP_COLUMNS = [f"marks_{n}" for n in range(2**_MARK_BITS // 64)]

# Spark interprets loops over arrays, so this many iterations are unrolled to use codegen.
_UNROLL_LIMIT = 12

# Up to this length, computing the edit distance is cheap enough to use as a prefilter.
_FAST_ALIGNMENT_LIMIT = 1000


def tokenize_words(line: Column) -> Column:
    """Split a line into lowercase ``WORD_PATTERN`` tokens, dropping whitespace and punctuation.

    A regex match costs far more than a split on spaces, so whole phrases are matched, then split.
    """
    phrases = regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0)
    return array_remove(split(array_join(phrases, " "), " "), "")


def max_allowed_edits(word_count: Column, threshold_pct: int) -> Column:
    """Return the maximum edit distance allowed when the longer line has ``word_count`` words."""
    return integer_divide(word_count.cast("bigint") * (100 - threshold_pct), 100)


def reach(word_count: Column, threshold_pct: int) -> Column:
    """Return the maximum length of a line that can be similar to one of ``word_count`` words."""
    return integer_divide(word_count.cast("bigint") * 100, threshold_pct)


def are_similar(left_words: Column, right_words: Column, threshold_pct: int) -> Column:
    """Check whether ``1 - edit distance / longer length`` is at least ``threshold_pct`` percent.

    Most pairs are decided by positional mismatches, counted from the start or, after the first
    mismatch, from the end, or by the words missing from one array. For the rest, the words are
    hashed to symbols, which can only underestimate the distance. If a pair passes but has a hash
    collision, it is compared again using the words' dense ranks, which distinguish nearly a million
    distinct words.
    """

    def compare_pair(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        max_edits = max_allowed_edits(greatest(size(left), size(right)), threshold_pct)

        def codes_within_limit(word_codes: Column) -> Column:
            def split_and_compare(encoded: Column) -> Column:
                sides = F.left(encoded, size(left)), F.right(encoded, size(right))
                return is_within_edit_distance(*sides, max_edits)

            return bind_once(_encode_as_chars(word_codes), split_and_compare)

        def mismatches_within_limit(matches: Column) -> Column:
            return size(array_remove(matches, True)) <= max_edits

        def passes_positional_check(matches: Column) -> Column:
            start = greatest(array_position(matches, False).cast("int"), lit(1))
            suffixes = (
                reverse(F.slice(side, start, size(side))) for side in (left, right)
            )
            return mismatches_within_limit(matches) | mismatches_within_limit(
                zip_with(*suffixes, equal_null)
            )

        all_words = concat(left, right)
        distinct_words = array_union(left, right)
        return (
            when(
                bind_once(zip_with(left, right, equal_null), passes_positional_check),
                True,
            )
            .when(size(array_except(left, right)) > max_edits, False)
            .when(~codes_within_limit(_hashed(all_words)), False)
            .when(
                size(array_distinct(_hashed(distinct_words))) == size(distinct_words),
                True,
            )
            .otherwise(codes_within_limit(_dense_word_ranks(all_words)))
        )

    return bind_once(array(left_words, right_words), compare_pair)


def with_word_bitmaps(df: DataFrame) -> DataFrame:
    """Replace the sorted word hashes in ``vocabulary`` with ``BITMAP_COLUMNS``, one bit per hash.

    The hashes are split into one range per bitmap column, so each is visited only once.
    """

    def build_bitmap(start: str, end: str) -> Column:
        mask_sql = f"shiftleft(1L, int(shiftright({{}}, {64 - _MARK_BITS})))".format
        tail_sql = f"slice(vocabulary, {start} + {_UNROLL_LIMIT + 1}, {end} - {start} - {_UNROLL_LIMIT})"
        terms = [mask_sql(f"vocabulary[{start} + {n}]") for n in range(_UNROLL_LIMIT)]
        terms.append(
            f"aggregate({tail_sql}, 0L, (bits, word) -> bits | {mask_sql('word')})"
        )
        masks = (
            expr(f"if({end} - {start} > {n}, {term}, 0L)")
            for n, term in enumerate(terms)
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    bounds = [
        n * 2**64 // len(BITMAP_COLUMNS) - 2**63 for n in range(1, len(BITMAP_COLUMNS))
    ]
    offsets = {
        f"below_{n}": array_position("bounded", lit(bound).cast("bigint")).cast("int")
        - n
        for n, bound in enumerate(bounds, 1)
    }
    ranges = zip(BITMAP_COLUMNS, pairwise(["0", *offsets, "size(vocabulary)"]))
    return (
        df.withColumn("bounded", sort_array(concat("vocabulary", lit(bounds))))
        .withColumns(offsets)
        .select(
            *df.drop("vocabulary").columns,
            *(build_bitmap(*span).alias(name) for name, span in ranges),
        )
    )


def passes_bitmap_filter(left: Column, right: Column, threshold_pct: int) -> Column:
    """Return false only if ``size`` and ``BITMAP_COLUMNS`` prove two word arrays are dissimilar.

    Each bit set on only one side costs an edit, in addition to any extra length of the other side.
    """
    max_size = greatest(left["size"], right["size"])
    min_matches = max_size - max_allowed_edits(max_size, threshold_pct)
    return (left["size"] - _count_missing_bits(left, right) >= min_matches) & (
        right["size"] - _count_missing_bits(right, left) >= min_matches
    )


def encode_words_as_chars(words: Column) -> Column:
    """Encode words as a string of one character per word. Equal words get the same character."""
    return _encode_as_chars(_hashed(words))


def outline(bitmaps: Column, symbols: Column) -> Column:
    """Build a signature struct from a word array's ``size``, ``BITMAP_COLUMNS`` and ``symbols``."""
    fields = (bitmaps[name].alias(name) for name in ("size", *BITMAP_COLUMNS))
    return struct(*fields, symbols.alias("symbols"))


def with_pivot_distance(signature: Column, pivot: Column) -> Column:
    """Extend a signature with its ``distance`` to a pivot and the bits not set in the pivot.

    The distance is null if there is no pivot, or if either array is too long to compare cheaply.
    """
    is_short = (signature["size"] <= _FAST_ALIGNMENT_LIMIT) & (
        pivot["size"] <= _FAST_ALIGNMENT_LIMIT
    )
    distance = when(is_short, levenshtein(signature["symbols"], pivot["symbols"]))
    new_bits = (
        signature[n].bitwiseAND(bitwise_not(pivot[n])).alias(f"new_{n}")
        for n in BITMAP_COLUMNS
    )
    fields = (
        signature[name].alias(name) for name in ("size", "symbols", *BITMAP_COLUMNS)
    )
    return struct(*fields, *new_bits, distance.alias("distance"))


def passes_pivot_filter(left: Column, right: Column, threshold_pct: int) -> Column:
    """Return false only if two signatures with the same pivot prove their arrays are dissimilar.

    By the triangle inequality, the edit distance is at least the difference of the pivot distances,
    and a word in neither the pivot nor the other array cannot reduce that difference. Equal words
    have equal symbols, so the symbol distance is also a lower bound on the word distance.
    """
    max_size = greatest(left["size"], right["size"])
    max_edits = max_allowed_edits(max_size, threshold_pct)

    def passes_lower_bound(source: Column, target: Column) -> Column:
        distance_diff = target["distance"] - source["distance"]
        return (
            zeroifnull(distance_diff + _count_missing_bits(source, target, "new_"))
            <= max_edits
        )

    is_within_limit = (
        call_function("levenshtein", left["symbols"], right["symbols"], max_edits) >= 0
    )
    is_within_bounds = passes_lower_bound(right, left) & passes_lower_bound(left, right)
    return is_within_bounds & ((max_size > _FAST_ALIGNMENT_LIMIT) | is_within_limit)


def is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two strings without line breaks are at most ``max_edits`` edits apart.

    The result is exact. With a high limit, Levenshtein takes quadratic time, so linear-time bounds
    are tried first. The sum of chunk-wise distances is an upper bound, and longer chunks tolerate
    larger shifts. The number of non-overlapping trigrams missing from the other string is a lower
    bound.
    """

    def extract_chunks(symbols: Column, pattern: str) -> Column:
        return regexp_extract_all(symbols, lit(pattern), 0)

    def chunk_distance(left_chunk: Column, right_chunk: Column) -> Column:
        return levenshtein(concat_ws("", left_chunk), concat_ws("", right_chunk))

    def upper_bound(length: int) -> Column:
        chunks = (
            extract_chunks(symbols, f".{{1,{length}}}") for symbols in (left, right)
        )
        return aggregate(
            zip_with(*chunks, chunk_distance), lit(0), lambda acc, x: acc + x
        )

    right_trigrams = concat(
        *(extract_chunks(substr(right, lit(start)), "...") for start in (1, 2, 3))
    )
    lower_bound = size(array_except(extract_chunks(left, "..."), right_trigrams))

    min_length, *longer_lengths = _CHUNK_LENGTHS
    exact_check = call_function("levenshtein", left, right, max_edits) >= 0
    result = when(max_edits <= min_length, exact_check)
    result = result.when(upper_bound(min_length) <= max_edits, True).when(
        lower_bound > max_edits, False
    )
    for length in longer_lengths:
        result = result.when(
            (max_edits > length) & (upper_bound(length) <= max_edits), True
        )
    return result.otherwise(exact_check)


def _count_missing_bits(source: Column, target: Column, prefix: str = "") -> Column:
    missing = (
        source[prefix + name].bitwiseAND(bitwise_not(target[name]))
        for name in BITMAP_COLUMNS
    )
    return sum(map(bit_count, missing))


def _hashed(words: Column) -> Column:
    shift = 64 - _SYMBOL_BITS
    return transform(words, lambda word: shiftrightunsigned(xxhash64(word), shift))


def _encode_as_chars(codes: Column) -> Column:
    hex_codes = transform(codes, lambda code: F.hex(code % _SYMBOLS + _FIRST_SYMBOL))
    return decode(unhex(concat_ws("000", lit(""), hex_codes)), "UTF-32")


def _dense_word_ranks(words: Column) -> Column:
    """Compute each word's dense rank by sorting.

    A sentinel sorts before each distinct word, so a word's rank is the count of earlier sentinels.
    """

    def position_entry(position: Column, value: Column) -> Column:
        return struct(position.alias("place"), value.alias("value"))

    def word_entry(word: Column, position: Column) -> Column:
        return struct(word.alias("word"), position.alias("place"))

    sentinels = transform(array_distinct(words), lambda word: word_entry(word, lit(-1)))
    positions = sort_array(concat(sentinels, transform(words, word_entry)))["place"]
    occurrences = F.filter(transform(positions, position_entry), lambda x: x.place >= 0)
    return sort_array(
        transform(occurrences, lambda x, i: position_entry(x.place, x.value - i))
    )["value"]
