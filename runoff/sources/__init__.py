"""Readers, cleaning of uploaded text and writers of reports."""
