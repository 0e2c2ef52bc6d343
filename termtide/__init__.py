"""Weekly rankings of search interest by region, built on PySpark."""

from termtide.model import DEFAULT_TERMS, Terms
from termtide.sources.warehouse import Warehouse

__all__ = ["DEFAULT_TERMS", "Terms", "Warehouse"]
