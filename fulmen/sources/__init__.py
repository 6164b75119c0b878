"""Readers and writers for input tables, stores, archives, netCDF files and the remote service."""
