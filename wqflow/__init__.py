"""wqflow: river water-quality analytics as composable Spark DataFrame jobs.

The package harmonises laboratory results from several source layouts, handles
values below detection limits, derives nutrient totals, builds model-ready
site-by-day tables, tests for seasonal trends, summarises trend-model output and
reports annual loads over a gage network.  Every operator is a plain function
from DataFrames to a DataFrame, so jobs compose with ``DataFrame.transform`` and
run as one lazy Spark plan over all sites at once.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
