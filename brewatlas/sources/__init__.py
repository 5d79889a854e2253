"""Readers and writers for map extracts, the gazetteer, the style list, message topics and stored tables."""
