"""Column expressions shared by the quote jobs."""
