"""Spark jobs for a daily weather archive and its station metadata."""

from gaugebook.session import build_session
from gaugebook.sources.archive import open_archive

__all__ = ["build_session", "open_archive"]
