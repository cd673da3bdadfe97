"""Readers and writers for input CSV files, stored tables, exports, the catalog and JDBC."""
