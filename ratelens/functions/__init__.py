"""Column expressions shared by the operators. Everything here is a native Spark expression."""
