"""Readers, writers and the type contract of the crash extracts."""
