"""Readers and writers for the topic and stored tables. Paths may use any Hadoop-compatible file system."""
