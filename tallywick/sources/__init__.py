"""Readers for tables, text files, Avro files and directory trees."""
