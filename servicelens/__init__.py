"""servicelens: support-desk analytics as Spark DataFrame jobs.

Cleaning raw ticket exports, service KPIs and rollups, data-quality scoring,
A/B and hypothesis tests, regression, causal and uplift estimation, time-series
profiling and forecasting, predictive models and run tracking. Every operator
takes DataFrames and column names and returns a DataFrame, so one Spark job
answers every segment at once.
"""

__version__ = "0.1.0"
