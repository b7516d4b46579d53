"""Column expressions shared by the operators. All are composed from Spark built-in functions."""
