"""Writers: the day-partitioned fact folder, gzip archives and JDBC export."""
