"""Analyses and jobs. An analysis transforms DataFrames into a DataFrame; a ``run_`` job also writes its results."""
