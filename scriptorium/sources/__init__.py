"""Readers: line files, envelope documents, CSV exports and declared-schema loads."""
