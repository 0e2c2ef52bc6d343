"""The data model: the compared terms, and the schemas and keys of the three layers.

* **raw** is wide and append-only: a row per region each time a window was pulled.
* **staging** is long: a row per region, window and term.
* **final** is staging plus each term's rank within its region and window.

A window is a pair ``(start_date, end_date)`` with an exclusive end date.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

WINDOW = ("start_date", "end_date")
RAW_KEY = ("geoname", *WINDOW)
RANK_GROUP = ("country", *WINDOW)
STAGING_KEY = ("country", "search_term", *WINDOW)
SERIES_KEY = ("country", "start_date")

# Start date of the weekly schedule. Earlier weeks come from the backfill.
SCHEDULE_START = date(2023, 2, 26)

# Single-word column names that could collide with a share column; all others contain an underscore.
_RESERVED_COLUMNS = frozenset(
    {"country", "geoname", "leader", "reason", "scope", "volume"}
)


@dataclass(frozen=True)
class Term:
    """A search term: its ``label`` in long tables and its ``column`` in wide ones."""

    label: str
    column: str

    @classmethod
    def named(cls, label: str) -> Term:
        """Create a term with a catalog-safe column name.

        An unreserved lowercase word is used as is; any other label is slugified and hash-suffixed.
        """
        if (
            re.fullmatch(r"[a-z][a-z0-9]{0,63}", label)
            and label not in _RESERVED_COLUMNS
        ):
            return cls(label, label)
        slug = "_".join(re.findall(r"[a-z0-9]+", label.lower()))[:40]
        digest = hashlib.sha256(label.encode()).hexdigest()[:10]
        return cls(label, f"term_{slug}_{digest}")

    @property
    def query_text(self) -> str:
        """The normalized query text used to match searches to this term."""
        return self.label.strip(" ").lower()


class Terms:
    """The search terms being compared, including the demoted term that ranks last in ties."""

    def __init__(self, labels: Iterable[str], demoted: str):
        self._terms = tuple(Term.named(label) for label in labels)
        query_texts = {term.query_text for term in self._terms}
        if "" in query_texts or len(query_texts) != len(self._terms):
            raise ValueError(f"terms must be non-empty and distinct, got {self.labels}")
        if demoted not in self.labels:
            raise ValueError(
                f"the demoted term {demoted!r} is not one of {self.labels}"
            )
        self.demoted = Term.named(demoted)

    def __iter__(self) -> Iterator[Term]:
        return iter(self._terms)

    def __len__(self) -> int:
        return len(self._terms)

    def __repr__(self) -> str:
        return f"Terms({self.labels!r}, demoted={self.demoted.label!r})"

    @property
    def labels(self) -> list[str]:
        return [term.label for term in self]

    @property
    def columns(self) -> list[str]:
        return [term.column for term in self]

    @property
    def rivals(self) -> list[Term]:
        """All terms except the demoted one."""
        return [term for term in self if term != self.demoted]

    @property
    def tie_order(self) -> list[Term]:
        """The tie-break order for equal shares: by code point, with the demoted term last."""
        return [*sorted(self.rivals, key=lambda term: term.label), self.demoted]


# The five tracked terms, in the column order of the raw table.
DEFAULT_TERMS = Terms(["vpn", "hack", "cyber", "security", "wifi"], demoted="vpn")


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if any, plus the given nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


def snapshot_schema(terms: Terms = DEFAULT_TERMS) -> StructType:
    """Return the schema for a region's shares in one window, with one column per term."""
    share_columns = dict.fromkeys(terms.columns, BIGINT)
    return build_schema(geoname=STRING, **share_columns, start_date=DATE, end_date=DATE)


def raw_schema(terms: Terms = DEFAULT_TERMS) -> StructType:
    """Return the snapshot schema plus ``batch_date``, the date of the pull."""
    return build_schema(snapshot_schema(terms), batch_date=DATE)


STAGING_SCHEMA = build_schema(
    country=STRING,
    search_term=STRING,
    search_term_interest=BIGINT,
    start_date=DATE,
    end_date=DATE,
)
FINAL_SCHEMA = build_schema(STAGING_SCHEMA, rank=BIGINT)
HISTORY_SCHEMA = build_schema(FINAL_SCHEMA, valid_from=DATE, valid_to=DATE)
LEDGER_SCHEMA = build_schema(
    layer=STRING,
    start_date=DATE,
    row_count=BIGINT,
    duplicate_keys=BIGINT,
    files_digest=STRING,
)
INGESTED_FILES_SCHEMA = build_schema(file_name=STRING, size=BIGINT, load_no=BIGINT)
FILE_LOADS_SCHEMA = build_schema(
    load_no=BIGINT, finished=BOOLEAN, earlier_writes=ArrayType(STRING)
)
