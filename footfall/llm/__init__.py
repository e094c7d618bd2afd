"""Operators that prepare text corpora for model training, each usable on its own."""
