"""Reading and writing: declared-schema table readers, the JDBC reader, the stored report
SQL, the report sink, and the month-partitioned case layout."""
