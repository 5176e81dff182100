"""Operators that prepare text for training language models, and the jobs that apply them."""
