"""Readers and writers: tables and snapshots, recorded API pages, exports and the warehouse."""
