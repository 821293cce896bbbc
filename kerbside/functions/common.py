"""Small column-expression utilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark evaluates an expression tree node by node inside higher-order
    functions; binding a shared subexpression keeps it from being computed
    again wherever ``body`` refers to it.
    """
    return F.get(F.transform(F.array(value), body), 0)
