"""Detect contact values whose email addresses cannot be extracted correctly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

from comarca.functions.cells import missing_to_null
from comarca.functions.emails import EMAIL_PATTERN, extract_emails
from comarca.sources.schemas import ROW_ID

# Loosely match email-like tokens: an "@" plus the adjacent address characters on both sides.
_LOCAL_PART_CHAR = r"[\p{L}\p{M}\p{N}._%+'’&*=!#$?^~-]"
_EMAIL_TOKEN_PATTERN = (
    rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}*+@[\p{{L}}\p{{M}}\p{{N}}._-]*"
)
_PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}]*"
_FULL_EMAIL_PATTERN = (
    rf"\A{_PUNCTUATION_PATTERN}{EMAIL_PATTERN}{_PUNCTUATION_PATTERN}\z"
)
_NON_ASCII_LETTER_PATTERN = r"[\p{L}\p{M}&&[^\x00-\x7F]]"


def find_malformed_contacts(
    school_rows: DataFrame, centre_rows: DataFrame
) -> DataFrame:
    """Return malformed, non-missing raw contact values with the first ``problem`` that applies."""
    text = col("email_text")
    contacts = school_rows.select(
        lit("schools").alias("register"), *ROW_ID, text
    ).unionByName(centre_rows.select(lit("centres").alias("register"), *ROW_ID, text))
    at_sign_count = length(text) - length(replace(text, lit("@")))
    has_adjacent_space = text.contains(" @") | text.contains("@ ")
    tokens = regexp_extract_all(text, lit(_EMAIL_TOKEN_PATTERN), 0)
    problem = (
        when(~text.contains("@"), "no_address")
        .when(
            exists(tokens, lambda token: token.rlike(_NON_ASCII_LETTER_PATTERN)),
            "foreign_letter",
        )
        .when(
            size(extract_emails(text)) < at_sign_count,
            when(has_adjacent_space, "space_at_sign").otherwise("incomplete_address"),
        )
        .when(
            exists(tokens, lambda token: ~token.rlike(_FULL_EMAIL_PATTERN)), "cut_short"
        )
    )
    non_missing = contacts.where(missing_to_null(text).isNotNull())
    return non_missing.withColumn("problem", problem).where(isnotnull("problem"))
