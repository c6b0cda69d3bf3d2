"""Column expressions. All are built-in Spark expressions unless their docstring says otherwise."""
