"""DataFrame-to-DataFrame operators of audience measurement."""
