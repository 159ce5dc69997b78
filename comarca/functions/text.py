"""Place name normalization for matching and display."""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache, partial
from itertools import batched, filterfalse, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    initcap,
    length,
    lower,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Java tests a character class's ranges sequentially, so group them to let it skip whole groups.
_RANGES_PER_GROUP = 20


def fold_accents(text: Column) -> Column:
    """Strip accents and lowercase: ``Ñandú`` becomes ``nandu``; ``º`` and ``§`` are unchanged.

    Applies canonical decomposition (NFD) and removes non-spacing marks, in every script.

    Avoids higher-order functions, which would disable codegen for the caller's projection. To fold
    more than two columns at once, ``transform`` an array of them: separate calls generate a method
    too large for the JVM to compile.
    """
    multi_base_pattern, (pad_args, select_args) = _multi_base_replacements()
    decomposed = regexp_replace(regexp_replace(text, *pad_args), *select_args)
    expanded = when(text.rlike(multi_base_pattern), decomposed).otherwise(text)
    stripped = regexp_replace(
        translate(expanded, *_single_base_translation()), _combining_mark_pattern(), ""
    )
    return lower(when(octet_length(text) == length(text), text).otherwise(stripped))


def title_case(text: Column) -> Column:
    """Capitalize each letter that does not follow a letter: ``o'x-y`` becomes ``O'X-Y``."""
    return array_join(transform(split(text, r"(?<!\p{L})(?=\p{L})"), initcap), "")


def collapse_prefix(text: Column, prefix: str | Column, label: str) -> Column:
    """Replace every value that starts with ``prefix`` (case-sensitive) with ``label``."""
    return when(text.startswith(prefix), label).otherwise(text)


def leading_words(text: Column, count: int) -> Column:
    """Return the first ``count`` space-separated words, joined by single spaces."""
    return array_join(F.slice(split(trim(text), " +", count + 1), 1, count), " ")


@cache
def _base_character_map() -> dict[str, str]:
    """Map each precomposed character to its NFD form without non-spacing marks."""
    return {
        composed: "".join(
            filterfalse(_is_combining_mark, unicodedata.normalize("NFD", composed))
        )
        for composed in filterfalse(
            partial(unicodedata.is_normalized, "NFD"), _all_characters()
        )
    }


@cache
def _single_base_translation() -> tuple[str, str]:
    """Return the ``translate`` arguments for precomposed characters with one base character."""
    mapping = {
        composed: base
        for composed, base in _base_character_map().items()
        if len(base) == 1
    }
    return "".join(mapping), "".join(mapping.values())


@cache
def _multi_base_replacements() -> tuple[str, list[tuple[str, str]]]:
    """Return a regex for multi-base characters (e.g. Hangul) and two replacements to expand them.

    A regex replacement can only vary its output through captured text. The first therefore appends
    all possible bases to the character, and the second uses lookaheads to capture the right ones.
    """
    decompositions = {
        composed: base
        for composed, base in _base_character_map().items()
        if len(base) > 1
    }
    alphabet = "".join(sorted(set("".join(decompositions.values()))))
    positions = range(max(map(len, decompositions.values())))

    def build_lookahead(position: int) -> str:
        chars_by_offset = defaultdict(list)
        for character, bases in decompositions.items():
            if position < len(bases):
                chars_by_offset[alphabet.index(bases[position])].append(character)
        branches = "|".join(
            f"{_character_class_pattern(chars)}.{{{offset}}}"
            for offset, chars in chars_by_offset.items()
        )
        return f"(?=(?:{branches})(.)|)"

    multi_base_pattern = _character_class_pattern(decompositions)
    padded_pattern = f"(?={multi_base_pattern}){''.join(map(build_lookahead, positions))}.{{{1 + len(alphabet)}}}"
    group_refs = "".join(f"${position + 1}" for position in positions)
    return multi_base_pattern, [
        (multi_base_pattern, f"$0{alphabet}"),
        (padded_pattern, group_refs),
    ]


@cache
def _combining_mark_pattern() -> str:
    """Return a regex for non-spacing marks; Java's own class may use another Unicode version."""
    return _character_class_pattern(filter(_is_combining_mark, _all_characters()))


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character) == "Mn"


def _all_characters() -> Iterable[str]:
    return map(chr, range(sys.maxunicode + 1))


def _character_class_pattern(characters: Iterable[str]) -> str:
    """Build a regex character class. The characters must be non-ASCII and in ascending order."""

    def build_bounded_class(ranges: Sequence[str], members: Iterable[str]) -> str:
        return f"[{ranges[0][0]}-{ranges[-1][-1]}&&[{''.join(members)}]]"

    consecutive_groups = groupby(
        enumerate(characters), lambda pair: ord(pair[1]) - pair[0]
    )
    runs = ("".join(character for _, character in run) for _, run in consecutive_groups)
    ranges = [run if len(run) < 3 else f"{run[0]}-{run[-1]}" for run in runs]
    group_patterns = (
        build_bounded_class(group, group)
        for group in batched(ranges, _RANGES_PER_GROUP)
    )
    return build_bounded_class(ranges, group_patterns)
