"""Readers for the log and table inputs."""

from tabload.sources.files import file_lines, landing_files, loadable_files
from tabload.sources.tables import read_input

__all__ = ["file_lines", "landing_files", "loadable_files", "read_input"]
