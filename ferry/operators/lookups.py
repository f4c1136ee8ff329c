"""Code lists kept together in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def code_lookup(refcode: DataFrame, codeset: str, key: str, columns: dict[str, str]) -> DataFrame:
    """One code set of a combined code table as its own lookup: ``key`` plus renamed columns."""
    rows = refcode.where(F.col("codeset") == codeset)
    return rows.select(F.col(key).alias(f"_{codeset}_key"),
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
