"""Memoization for Column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def cache_expression(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize the expressions returned by ``build``, since each node costs a JVM call to create.

    Expressions reference JVM objects, so the cache key includes the active SparkContext.
    """

    @lru_cache(maxsize=256)
    def build_for_context(_: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
