"""Spark jobs for customs import records and for the timing logs of the runs that analyse them."""

__version__ = "0.1.0"
