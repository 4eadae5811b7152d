"""Grading operators: pure DataFrame-to-DataFrame functions."""
