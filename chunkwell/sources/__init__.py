"""Readers and writers for PDF directories, chunk directories, collections, indexes and exported answers."""
