"""Readers: lake tables, database shards, message topics and text files."""
