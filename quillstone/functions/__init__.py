"""Column expressions shared by several jobs."""
