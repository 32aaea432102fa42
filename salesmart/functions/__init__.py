"""Column expressions shared by the jobs; all are native Spark expressions, none is a Python UDF."""

from salesmart.functions.columns import *
