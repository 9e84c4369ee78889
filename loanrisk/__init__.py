"""Mortgage default risk on Spark.

Reads loan origination and monthly performance records, validates and encodes
borrower and loan features, derives one default label per loan from its
payment history, and trains, applies and evaluates a logistic regression,
with every step running as Spark DataFrame or MLlib work.
"""

__version__ = "0.1.0"
