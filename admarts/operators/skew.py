"""Giving rows the values of their group when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with over a thousandth of all grouped rows is joined by broadcast: there are fewer than a thousand.
LARGE_SHARE = 1000


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join ``rows`` to ``groups`` (unique on ``key``, with the number of rows in ``size``).

    Both sides are read twice, so pass stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * LARGE_SHARE > total))
    rest = rows.join(large, key, "left_anti").join(groups.where(F.col(size) * LARGE_SHARE <= total), key, "left")
    return rest.unionByName(rows.join(large, key))
