"""storemart: a retail warehouse on Spark, from landed files to marts, checks and reports."""

__version__ = "0.1.0"
