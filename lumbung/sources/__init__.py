"""Readers and writers: tables, landed files, CSV, documents, relational import, topics."""
