"""Readers and writers: input tables, delimited text, ZIP archives, result tables and models."""
