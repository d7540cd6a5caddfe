"""Readers and writers: the checklist export, the taxonomy, polygon layers and report files."""
