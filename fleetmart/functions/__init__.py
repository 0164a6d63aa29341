"""Column expressions shared by the operators, implemented with Spark built-ins only."""
