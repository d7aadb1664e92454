"""Small helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches or inside lambdas, so an
    expensive parse would otherwise run once per reference.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def xor_hashes(hashes: Column) -> Column:
    """Combine an array of hashes with XOR. Any input hash can be removed from the result by XORing it again."""
    return F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
