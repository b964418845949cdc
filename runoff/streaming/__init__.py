"""Incremental jobs over payment files as they are posted."""
