"""Row-level expressions that combine multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    md5,
    struct,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none is."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the true conditions, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def select_evaluated_once(**expressions: Column) -> Column:
    """Select expensive expressions under the given aliases, evaluating each once per row.

    Catalyst inlines an aliased expression into every filter that references it, which would parse
    a response body or a number several times. It doesn't inline through a generator.
    """
    return inline(array(struct(*(e.alias(name) for name, e in expressions.items()))))


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the columns as strings joined by '-'. Null and '' hash differently."""
    parts = (coalesce(col(name).cast("string"), lit("<null>")) for name in columns)
    return md5(concat_ws("-", *parts))
