"""Normalization of search queries, region names and term labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtide.model import Terms

# Prefix used by legacy loads to sort the demoted term after the other terms.
LEGACY_SORT_PREFIX = "~~~~||"


def normalize_query(query: Column | str) -> Column:
    """Trim and lowercase a search query, preserving internal whitespace and accents."""
    return F.lower(F.trim(query))


def term_position(query: Column | str, terms: Terms) -> Column:
    """Return the 1-based position of the term matching a search query, or 0 if none matches."""
    term_queries = F.array(*[F.lit(term.query_text) for term in terms])
    return F.coalesce(F.array_position(term_queries, normalize_query(query)), F.lit(0))


def term_label_at(position_col: str, terms: Terms) -> Column:
    """Return the term label for a :func:`term_position`, or null for an unmatched query."""
    return F.get(
        F.array(*map(F.lit, terms.labels)), F.col(position_col).cast("int") - 1
    )


def canonical_region(name: Column | str) -> Column:
    """Normalize a region name by trimming, collapsing repeated spaces and lowercasing."""
    return F.lower(F.regexp_replace(F.trim(name), " {2,}", " "))


def legacy_sort_label(label: Column | str, demoted_label: str) -> Column:
    """Build a label's legacy sort key by prefixing every occurrence of the demoted term."""
    return F.replace(
        label, F.lit(demoted_label), F.lit(LEGACY_SORT_PREFIX + demoted_label)
    )
