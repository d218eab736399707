"""Column expressions shared by the operators: hashing, linear algebra, metrics."""
