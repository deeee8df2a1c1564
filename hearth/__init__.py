"""hearth: house-price feature, training and scoring jobs on Spark.

The package turns raw house and sales feeds into a star schema and keyed
feature tables, assembles training and scoring sets, trains small neural
regressors across executors, keeps runs and model versions in ordinary
tables, and scores sales in batch or as a stream. Everything is expressed
with the public DataFrame, SQL, ML and Structured Streaming APIs.
"""

__version__ = "0.1.0"
