"""Readers and writers: archives, the network document, landed files, sinks."""

from roadcast.sources.archive import read_table, row_counts, scan_archive, table_path
from roadcast.sources.network import Network, NetworkVersionError, load_network

__all__ = ["Network", "NetworkVersionError", "load_network", "read_table", "row_counts",
           "scan_archive", "table_path"]
