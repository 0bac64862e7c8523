"""Analyses and jobs for the logs and timing checkpoints of past customs report runs."""
