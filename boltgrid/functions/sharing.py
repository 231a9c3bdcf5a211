"""Helpers to avoid rebuilding and re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across branches or inside lambdas.
    """
    return F.transform(F.array(value), func)[0]


def built_once(build: Callable) -> Callable:
    """Memoize a builder function for the lifetime of the SparkContext. Arguments must be hashable.

    Building a large expression takes thousands of JVM calls, which a stream would otherwise repeat every micro-batch.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
