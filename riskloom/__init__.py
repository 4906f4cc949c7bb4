"""riskloom: credit-risk feature engineering on Spark DataFrames.

The library turns raw consumer-credit applications, the applicants' other
credits and those credits' monthly statuses into model-ready tables:

* application features: sentinel cleaning, ratios, flags, row statistics,
  peer-group aggregates and each row's deviation from its peers;
* history features: look-back statistics of delinquency, a recency trend and
  short-to-long-period fractions per applicant.

Everything is expressed with Spark's DataFrame API so that Catalyst plans it
and the work is spread over the cluster.  Subpackages:

``sources``    reading and writing tables (Parquet, CSV) and scratch folders
``functions``  column expressions (safe division, row statistics, decoding)
``operators``  DataFrame-to-DataFrame building blocks
``plans``      the end-to-end feature jobs built from the operators
``streaming``  Structured Streaming versions of the row and history jobs
"""

__version__ = "0.1.0"
