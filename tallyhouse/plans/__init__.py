"""Batch jobs that load and maintain the lake and the warehouse."""
