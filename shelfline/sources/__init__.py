"""Readers and writers for landed tables, date-partitioned snapshots, versioned tables and warehouses."""
