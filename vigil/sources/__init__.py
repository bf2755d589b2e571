"""Readers and writers: the only modules that know about formats and paths."""
