"""Column and null-handling helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a ``Column`` given a column or its name, as built-in Spark functions accept both."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return F.nullif(as_column(text), F.lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text, for comparing manually entered names."""
    return F.lower(F.trim(text))
