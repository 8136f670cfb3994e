"""Missing-value tokens.

CSV readers turn a fixed set of tokens (empty text, ``NA``, ``NULL``, ``NaN``
and friends) into missing values.  Matching is exact: case matters and a
value with spaces such as ``' NA'`` stays a value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from salesmart.model import LOADER_COLUMNS, MISSING_TOKENS


def is_missing_token(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when ``c`` is null or exactly one of the missing tokens."""
    return c.isNull() | c.isin(list(tokens))


def _sql_list(tokens: Iterable[str]) -> str:
    return ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens)


def normalize_missing(
    df: DataFrame, columns: Iterable[str] = LOADER_COLUMNS, tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing tokens by real nulls in ``columns``; other values are unchanged."""
    listed = _sql_list(tokens)
    cols = set(columns)
    exprs = [
        f"CASE WHEN `{n}` IN ({listed}) THEN NULL ELSE `{n}` END AS `{n}`" if n in cols else f"`{n}`"
        for n in df.columns
    ]
    return df.selectExpr(*exprs)
