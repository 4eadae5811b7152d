"""Column expressions shared by the grading operators."""
