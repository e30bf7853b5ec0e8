"""Readers and writers: catalog tables, staged pairs, archives, the object
store and bulk index files."""
