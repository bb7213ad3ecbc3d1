"""Extract the URL components used to group pages. Missing components are empty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_extract, rtrim

# Second-level labels that form a public suffix with a country-code TLD, as in example.co.uk.
PUBLIC_SECOND_LEVEL_LABELS = "ac|co|com|edu|gob|gouv|gov|ne|net|or|org"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot. The scheme is optional."""
    pattern = (
        r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
    )
    return rtrim(regexp_extract(lower(coalesce(url, lit(""))), pattern, 1), lit("."))


def extract_registered_domain(host: Column) -> Column:
    """Return the host's registered domain, such as example.org for blog.example.org."""
    pattern = rf"(?:^|\.)([^.]++\.(?:(?:{PUBLIC_SECOND_LEVEL_LABELS})\.[a-z]{{2}}|[^.0-9][^.]*+))\z"
    return coalesce(nullif(regexp_extract(host, pattern, 1), lit("")), host)


def extract_tld(host: Column) -> Column:
    """Return the host's top-level domain."""
    return regexp_extract(host, r"\.([^.0-9][^.]*+)\z", 1)
