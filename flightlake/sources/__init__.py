"""Readers and writers for landed snapshots, registry downloads, stored tables and exports."""
