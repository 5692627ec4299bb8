"""Let bindings for reusing a value within a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda uses it for every element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
