"""Readers: service tables, raw upload files and cleaned upload lines."""
