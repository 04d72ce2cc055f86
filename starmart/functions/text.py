"""Full-text tokenisation of product names and descriptions.

A token is a maximal run of Unicode letters and digits, lower-cased, with
no accent folding.  Tokens shorter than three characters and the stop
words below are not indexed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
MIN_TOKEN_LENGTH = 3

# Words too common to index (the default full-text stop list).
STOP_WORDS = [
    "a", "about", "an", "are", "as", "at", "be", "by", "com", "de", "en", "for", "from", "how", "i",
    "in", "is", "it", "la", "of", "on", "or", "that", "the", "this", "to", "was", "what", "when",
    "where", "who", "will", "with", "und", "www",
]


def tokens(text: Column) -> Column:
    """Indexed tokens of ``text`` in order, repeats kept (NULL gives none)."""
    raw = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(raw, lambda t: (F.length(t) >= MIN_TOKEN_LENGTH) & ~F.array_contains(stops, t))


def query_tokens(text: str) -> list[str]:
    """Python tokenisation of a search string by the same rules."""
    found = re.findall(r"[^\W_]+", text.lower())
    return [t for t in found if len(t) >= MIN_TOKEN_LENGTH and t not in STOP_WORDS]
