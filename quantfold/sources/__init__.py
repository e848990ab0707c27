"""Readers and writers: raw tables, the clean bars table, run store, documents."""
