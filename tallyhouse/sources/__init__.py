"""Readers and writers for the source database, delivered files, the lake and the warehouse."""
