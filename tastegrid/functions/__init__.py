"""Column expressions and the two NumPy routines that run on executors."""
