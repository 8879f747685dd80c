"""Explicit schemas, batch and stream readers, and file-system helpers."""
