"""Readers and writers: webhook deliveries, API dumps, databases, logs, files and archives."""
