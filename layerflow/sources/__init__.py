"""Readers and writers for landing files, the layered warehouse, the catalog and JDBC."""
