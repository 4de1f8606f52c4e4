"""Plain Python reference implementations that compute expected query results independently of the library."""
