"""Source builders: Kafka topics, JDBC tables and queries, files in folders."""
