"""Readers and writers: files, catalog tables, SQL databases, object stores and scratch space."""
