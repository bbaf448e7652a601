"""Readers and writers: the feeds, ingest with quarantine, text dumps, CSV splits and models."""
