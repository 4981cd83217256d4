"""encore: Spark-native feature engineering and replay prediction over music play logs.

Operators are plain functions over DataFrames and Columns; the jobs in
``encore.plans`` and ``encore.streaming`` compose them into the reports,
feature tables and models a data team runs over the full play log.
"""

__all__ = ["session"]
