"""orderlens: order analytics for online shops, built on Spark DataFrames.

Every analysis is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job: filters and column pruning reach the Parquet scan, aggregates
combine map-side, and the cross-shop ``all`` scope is computed in the same pass
as the per-shop figures.
"""

from orderlens.scopes import ALL_SCOPE

__all__ = ["ALL_SCOPE"]
