"""barlab: market time-series analytics on Spark.

Turns a raw trade feed (or landed vendor price files) for many symbols into weekly and
intraday bars, computes technical indicators per symbol, assembles time-aligned feature
tables, trains and compares forecasting models, and tracks forecast error.

Every public function is a DataFrame-to-DataFrame step; the ``plans`` package wires them into
jobs that take table paths as arguments.
"""

__version__ = "0.1.0"
