"""Corpus preparation: de-duplication, cleaning, scoring, privacy, sharding and encoding of text."""
