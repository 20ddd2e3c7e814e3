"""Column expressions for cleaning text and extracting modelling terms."""
