"""basketry: retail analytics on Spark.

Cleans a raw order-line export, runs revenue and cohort analyses, builds
point-in-time customer features and RFM scores, a rolling churn panel, churn
classifiers evaluated out of time, customer segments and a daily revenue
backtest. Every step is a DataFrame-in, DataFrame-out function so that Spark
plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
