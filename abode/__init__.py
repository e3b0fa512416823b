"""abode: Spark-native profiling, featurizing and scoring of rental listings.

Every operator is a function from DataFrames to a DataFrame built from Spark
expressions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
