"""Keeping the review table current while results arrive as a stream."""
