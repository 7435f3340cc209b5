"""Let-binding for column expressions, to avoid repeated evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often it is referenced.

    A separate column does not guarantee this, as predicate pushdown inlines copies of ``expr``.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]
