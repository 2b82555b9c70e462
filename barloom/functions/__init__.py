"""Column expressions for times, prices and CSV text, and small NumPy helpers for tasks."""
