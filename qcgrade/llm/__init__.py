"""Operators that prepare text, embedding and conversation tables for model training."""
