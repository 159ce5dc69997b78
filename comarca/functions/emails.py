"""Email address extraction from free-text contact fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, substring_index

# An ASCII local part, a host and a top-level domain of at least two letters.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# A match can only start at the end of the previous match or at the start of a word. Anchoring
# there stops the regex engine from retrying at every character of a long word.
_MATCH_START = r"(?:\G|(?<![a-zA-Z0-9._%+-]))"


def extract_emails(text: Column) -> Column:
    """Extract all email addresses in order, preserving case and duplicates."""
    return regexp_extract_all(text, lit(_MATCH_START + EMAIL_PATTERN), 0)


def email_host(email: Column) -> Column:
    """Return the lowercased domain after the ``@``."""
    return lower(substring_index(email, "@", -1))


def email_provider(email: Column) -> Column:
    """Return the first label of the host, so that a provider's country domains group together."""
    return substring_index(email_host(email), ".", 1)
