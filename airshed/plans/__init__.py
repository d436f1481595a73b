"""Composite jobs and the queries built from them.

Each ``*_query(spark, data_dir)`` function reads the tables of one data
folder and returns the result DataFrame; the building blocks below them take
DataFrames and parameters so jobs can run on any source.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """Text of a reference SQL file shipped beside the plans (``<name>.sql``)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
