"""Row-wise share and rank expressions for wide-format data.

A wide row contains every term for its region and window, so terms can be ranked by comparing
columns, without a shuffle or sort. The number of comparisons is quadratic in the number of terms,
so they are built as a SQL string and sent to the JVM in a single call.

Functions that accept ``struct_col`` read the term values from the fields of that struct column.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtide.model import Term, Terms

_EPSILON = 1e-9


def row_total(terms: Terms, struct_col: str | None = None) -> Column:
    """Sum the term columns in each row."""
    return F.expr(" + ".join(_term_column_sql(term, struct_col) for term in terms))


def share_total(terms: Terms) -> Column:
    """Sum a row's shares as decimals to avoid overflow, treating nulls as 0."""
    share_exprs = (
        f"CAST(coalesce({_term_column_sql(term)}, 0) AS DECIMAL(19, 0))"
        for term in terms
    )
    return F.expr(" + ".join(share_exprs))


def all_zero(terms: Terms) -> Column:
    """Check whether every share is 0, which is how the source reports a low-volume region."""
    return F.expr(" AND ".join(f"{_term_column_sql(term)} <=> 0" for term in terms))


def all_shares_non_null(terms: Terms) -> Column:
    """Check whether every share is non-null."""
    return F.expr(
        " AND ".join(f"{_term_column_sql(term)} IS NOT NULL" for term in terms)
    )


def has_valid_shares(terms: Terms) -> Column:
    """Check whether all shares are between 0 and 100 and sum to 100 within rounding tolerance."""
    in_range_sql = " AND ".join(
        f"{_term_column_sql(term)} BETWEEN 0 AND 100" for term in terms
    )
    has_valid_total = F.abs(row_total(terms) - 100) <= len(terms) // 2
    return F.when(F.expr(in_range_sql), has_valid_total).otherwise(False)


def rounded_percent(term: Term, total_col: str, min_total: int = 1) -> Column:
    """Return a term's count as a percentage of ``total_col``, rounded half up using integer math.

    The result is 0 when the total is zero or below ``min_total``.
    """
    percent_sql = (
        f"(200 * {_term_column_sql(term)} + {total_col}) div (2 * {total_col})"
    )
    return F.expr(f"IF({total_col} >= {max(min_total, 1)}, {percent_sql}, 0)")


def rank_in_row(term: Term, terms: Terms, struct_col: str | None = None) -> Column:
    """Return a term's 1-based rank: descending, nulls last, ties broken by ``terms.tie_order``."""
    tie_order = terms.tie_order
    tie_index = tie_order.index(term)
    outranked_flags = [
        f"IF({_outranks_sql(other, term, struct_col)}, 1, 0)"
        for other in tie_order[:tie_index]
    ]
    outranked_flags += [
        f"IF({_outranks_sql(term, other, struct_col)}, 0, 1)"
        for other in tie_order[tie_index + 1 :]
    ]
    return F.expr(" + ".join(["1L", *outranked_flags]))


def outranks(term: Term, other: Term, terms: Terms) -> Column:
    """Check whether ``term`` ranks ahead of ``other``."""
    if terms.tie_order.index(term) < terms.tie_order.index(other):
        return F.expr(_outranks_sql(term, other))
    return F.expr(f"NOT {_outranks_sql(other, term)}")


def has_same_ranking(terms: Terms, left: str, right: str) -> Column:
    """Check whether two structs of per-term values produce the same ranking."""
    conditions = [
        f"{_outranks_sql(first, second, left)} = {_outranks_sql(first, second, right)}"
        for first, second in combinations(terms.tie_order, 2)
    ]
    return F.expr(" AND ".join(["true", *conditions]))


def is_tied(term: Term, terms: Terms) -> Column:
    """Check whether another term has the same share, using null-safe equality."""
    conditions = [
        f"{_term_column_sql(term)} <=> {_term_column_sql(other)}"
        for other in terms
        if other != term
    ]
    return F.expr(" OR ".join(["false", *conditions]))


def sorted_shares(terms: Terms) -> Column:
    """Return a row's shares as an array in rank order."""
    return F.sort_array(F.array(*terms.columns), asc=False)


def leader(terms: Terms) -> Column:
    """Return the label of the top-ranked term, even if all shares are zero or null."""
    shares = F.array(*[term.column for term in terms.tie_order])
    labels = F.array(*[F.lit(term.label) for term in terms.tie_order])
    position = F.coalesce(F.array_position(shares, F.array_max(shares)), F.lit(1))
    return F.element_at(labels, position.cast("int"))


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly zero."""
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def _term_column_sql(term: Term, struct_col: str | None = None) -> str:
    return f"`{struct_col}`.`{term.column}`" if struct_col else f"`{term.column}`"


def _outranks_sql(first: Term, second: Term, struct_col: str | None = None) -> str:
    """Build a SQL predicate for ``first`` ranking ahead of ``second``, where ``first`` wins ties."""
    first_col = _term_column_sql(first, struct_col)
    second_col = _term_column_sql(second, struct_col)
    return f"coalesce({first_col} >= {second_col}, {second_col} IS NULL)"
