"""Row-level functions: column expressions and NumPy helpers for processing individual photos on executors."""
