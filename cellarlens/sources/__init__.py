"""Readers and writers: raw tables, CSV landing files and table sinks."""
