"""Readers and writers: landing tables, raw feed files and clean CSV outputs."""

from wxfact.sources.landing import Landing, load_landing

__all__ = ["Landing", "load_landing"]
