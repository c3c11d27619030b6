"""Readers: the raw tables, delimited series files, JSON payloads and object stores."""
