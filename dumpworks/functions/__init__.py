"""Column expressions built from Spark's own functions (no Python UDFs,
except the Arrow-batched MinHash signature)."""

from dumpworks.functions.dates import lenient_date, with_registration_date
from dumpworks.functions.entities import decode_entities
from dumpworks.functions.html import html_to_text, words
from dumpworks.functions.search import contains_term, like_pattern, matches_term
from dumpworks.functions.text import fold_location, has_text, link_key, website_host

__all__ = [
    "lenient_date", "with_registration_date", "decode_entities", "html_to_text", "words",
    "like_pattern", "matches_term", "contains_term", "fold_location", "has_text", "link_key", "website_host",
]
