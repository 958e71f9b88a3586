"""Operators that prepare text, vectors and web addresses for model training."""
