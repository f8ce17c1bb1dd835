"""riskloom: credit-default scoring on Spark.

Clean loan applications into feature vectors, train tree-ensemble default
classifiers, score applications in batch or as a stream, keep an append-only
prediction log and summarise it, using DataFrames, Spark SQL and MLlib only.
"""

__version__ = "0.1.0"
