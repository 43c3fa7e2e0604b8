"""Readers and writers for tables, CSV files, word vectors, checkpoints and metric histories."""
