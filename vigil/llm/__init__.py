"""Operators that prepare web and document corpora for training language models."""
