"""Generic DataFrame transformations. Columns are passed as arguments, so nothing is specific to customs or logs."""
