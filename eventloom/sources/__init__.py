"""Readers and writers: Parquet tables, Kafka topics, JSON dumps, CSV and the schema registry."""
