"""Readers and writers: raw tables, delimited text, rate file, calendar, snapshots,
message publishing, partitioned writes and JDBC."""
