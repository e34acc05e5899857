"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_dimensions(
    fact: DataFrame,
    steps: Sequence[tuple[DataFrame, Column | str | Sequence[str]]],
    how: str = "left",
) -> DataFrame:
    """Join a chain of dimensions onto a fact table.

    With ``how='left'`` unmatched fact rows are kept with NULL attributes.
    Spark broadcasts a dimension when its bytes are below the session's
    threshold; larger ones are joined by a shuffle.
    """
    out = fact
    for dim, on in steps:
        out = out.join(dim, on, how)
    return out


def join_two_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, str],
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join one dimension several times, once per role, under prefixes.

    ``roles`` maps an output prefix to the fact column holding that role's
    key (for example ``{"ORIGIN_": "origin_airport"}``); ``columns`` maps a
    dimension column to the suffix it gets (``{"airport": "AIRPORT_NAME"}``).
    """
    out = fact
    for prefix, fact_key in roles.items():
        key_alias = f"__{prefix}key"
        role_dim = dim.select(
            F.col(dim_key).alias(key_alias),
            *[F.col(src).alias(prefix + suffix) for src, suffix in columns.items()],
        )
        out = out.join(role_dim, out[fact_key] == role_dim[key_alias], how).drop(key_alias)
    return out


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``keys`` ascending.

    Sort-then-limit plans as a per-partition top-k followed by one small
    merge, never a full sort of the input.
    """
    return df.orderBy(F.desc(measure), *[F.asc(c) for c in keys]).limit(k)


def filter_present(df: DataFrame, column: str, non_empty: bool = False) -> DataFrame:
    """Keep rows whose ``column`` is not NULL (and, optionally, not empty)."""
    cond = F.col(column).isNotNull()
    if non_empty:
        cond = cond & (F.col(column) != F.lit(""))
    return df.where(cond)


def case_flags(conditions: Sequence[tuple[Column, object]], default: object) -> Column:
    """First value whose condition holds, else ``default`` (NULL conditions fail)."""
    expr = None
    for cond, value in conditions:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in one projection: ``{source: target}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
