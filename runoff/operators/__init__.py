"""DataFrame operators of the reserving method."""
