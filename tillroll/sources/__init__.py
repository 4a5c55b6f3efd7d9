"""Readers and writers: landed tables, managed tables, CSV files, message logs."""
