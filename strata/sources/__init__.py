"""Readers for CSV drops, raw trip extracts, the zone lookup and JDBC tables."""
