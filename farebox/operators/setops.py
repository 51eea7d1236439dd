"""Stacking trip families into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.operators.transforms import common_columns, rename_timestamps, tag_service


def union_services(frames: dict[str, DataFrame], column: str = "service_type") -> DataFrame:
    """Stack trip families on their shared columns, keeping duplicates.

    Timestamps lose their family prefix first; the shared columns keep the first frame's order and a
    ``service_type`` tag names the family of each row. Stacking is a union of scans, so it adds no
    shuffle.
    """
    renamed = {name: rename_timestamps(df) for name, df in frames.items()}
    dfs = list(renamed.values())
    shared = common_columns(dfs[0], *dfs[1:])
    out = None
    for name, df in renamed.items():
        part = tag_service(df.select(*shared), name, column)
        out = part if out is None else out.unionByName(part)
    return out
