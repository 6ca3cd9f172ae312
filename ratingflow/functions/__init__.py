"""Column expressions and a few NumPy kernels that run on executors."""
