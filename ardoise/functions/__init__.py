"""Column expressions for text normalisation, review keys, and HTML and JSON parsing."""
