"""License detection by sentence matching, using only column expressions.

Each text is converted to a sequence of sentence IDs, which is matched against ordered rules to
identify licenses (German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010). Merely mentioning a license does not count as a grant,
and licenses that share sentences are distinguished by their sentence sequence.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from comarca.llm.documents import text_or_empty
from comarca.llm.expressions import bind_once
from comarca.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    LEGAL_WORDS,
    CAVEAT_PATTERN,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    SHORT_GRANT_PREFIXES,
    LicenseRule,
)

# License texts are often hard-wrapped inside comments, so a line break only ends a sentence when
# the next line has no words.
_SENTENCE_END_PATTERN = r"[.!?]\s(?<!\b(?:v|inc|ltd|corp)\.\s)|\n[^\p{L}\p{N}\n]*+\n"
# A license tag counts as its own sentence even without closing punctuation.
_TAG_LINE_PATTERN = r"(?m)(?:spdx-license-identifier|^license):.*"

# Fallback IDs for unrecognised sentences with and without a legal word, respectively.
_UNKNOWN, _OTHER = "unknown", "other"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the licenses detected in its full text.

    ``findings`` lists each ``license`` in text order, with its ``category`` and the zero-based
    indexes of its ``first_sentence`` and ``last_sentence``. ``licenses`` holds the distinct names
    and ``category`` the most restrictive category; both ignore "all rights reserved" if a license
    is granted. ``unknown_sentences`` counts unrecognised sentences that contain a legal word and
    need review, including grants with a negation or extra restriction in the same sentence.

    Null or empty texts, and texts without a match, give empty lists and a null category. Empty
    input gives an empty result. There is no shuffle, and other columns are not read. Each custom
    sentence must contain one of the ``keywords``.
    """

    def match_sentence_ids(sentence: Column) -> Column:
        """Return the IDs of all matching patterns; a list of clauses or licenses can match several."""
        phrases = regexp_extract_all(sentence, lit(any_sentence_pattern), 0)
        matched_ids = transform(
            phrases, lambda phrase: _first_match(phrase, sentence_cases)
        )
        has_caveat = regexp_replace(sentence, any_sentence_pattern, "").rlike(
            rf"\b(?:{CAVEAT_PATTERN})\b"
        )
        return bind_once(
            array_join(matched_ids, " "),
            lambda ids: when(
                _contains_any(ids, SHORT_GRANT_PREFIXES) & has_caveat, _UNKNOWN
            ).otherwise(ids),
        )

    def label_sentence(sentence: Column, index: Column) -> Column:
        matched_ids = when(
            _contains_any(sentence, keywords), match_sentence_ids(sentence)
        ).otherwise("")
        fallback = when(_contains_any(sentence, LEGAL_WORDS), _UNKNOWN).otherwise(
            _OTHER
        )
        sentence_ids = regexp_replace(matched_ids, lit("^$"), fallback)
        return regexp_replace(
            sentence_ids, lit(" |$"), concat(lit(":"), index, lit(" "))
        )

    def build_finding(rule_match: Column) -> Column:
        first, last = (
            regexp_extract(rule_match, pattern, 1)
            for pattern in (r":(\d+) ", r":(\d+) $")
        )
        finding = _first_match(rule_match, rule_cases).withField(
            "first_sentence", first.cast("int")
        )
        return finding.withField("last_sentence", last.cast("int"))

    any_sentence_pattern = rf"\b(?:{_join_alternatives(sentences.values())})\b"
    sentence_cases = [(pattern, lit(name)) for name, pattern in sentences.items()]
    rule_cases = [(_sequence_pattern(rule), _license_struct(rule)) for rule in rules]
    any_rule_pattern = (
        rf"(?<!\S)(?:{_join_alternatives(pattern for pattern, _ in rule_cases)})"
    )

    lowercased = docs.select("doc_id", lower(text_or_empty()).alias("text"))
    candidate_text = when(_contains_any(col("text"), keywords), col("text")).otherwise(
        ""
    )
    sequence = array_join(
        transform(normalised_sentences(candidate_text), label_sentence), ""
    )
    matches = regexp_extract_all("sequence", lit(any_rule_pattern), 0)
    scanned = lowercased.select("doc_id", sequence.alias("sequence")).select(
        "doc_id",
        transform(matches, build_finding).alias("findings"),
        regexp_count("sequence", lit(rf"(?<!\S){_UNKNOWN}:")).alias(
            "unknown_sentences"
        ),
    )
    grants = F.filter("findings", lambda finding: finding.category != "proprietary")
    effective_findings = when(size(grants) > 0, grants).otherwise(col("findings"))
    categories = array_intersect(lit(list(CATEGORIES)), effective_findings.category)
    return scanned.select(
        "doc_id",
        array_sort(array_distinct(effective_findings.license)).alias("licenses"),
        try_element_at(categories, lit(-1)).alias("category"),
        "findings",
        "unknown_sentences",
    )


def normalised_sentences(lowered: Column) -> Column:
    """Split lowercased text into sentences normalised for matching, dropping those without words."""
    us_spelling = replace(lowered, lit("licenc"), lit("licens"))
    delimited = regexp_replace(us_spelling, _TAG_LINE_PATTERN, ". $0. ")
    sentences = split(
        regexp_replace(delimited, r"\+(?<=\d\+)", " or later"), _SENTENCE_END_PATTERN
    )
    normalised = transform(
        sentences,
        lambda sentence: array_join(
            regexp_extract_all(sentence, lit(r"[\p{L}\p{N}]++(?:(?<=\d)\.\d++)?"), 0),
            " ",
        ),
    )
    return F.filter(normalised, lambda sentence: sentence.rlike(r"\p{L}{2}"))


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, words))


def _join_alternatives(patterns: Iterable[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def _first_match(text: Column, cases: Sequence[tuple[str, Column]]) -> Column:
    return coalesce(
        *(when(text.rlike(f"^(?:{pattern})$"), value) for pattern, value in cases)
    )


def _sequence_pattern(rule: LicenseRule) -> str:
    return "".join(
        rf"(?:{re.escape(name.removesuffix('?'))}:\d+ ){'?' if name.endswith('?') else ''}"
        for name in rule.sentences.split()
    )


def _license_struct(rule: LicenseRule) -> Column:
    return struct(
        lit(rule.license).alias("license"), lit(rule.category).alias("category")
    )
