"""Analyses and jobs on customs records. Origins are not normalized: they are case- and whitespace-sensitive."""
