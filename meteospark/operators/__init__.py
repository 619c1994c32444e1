"""DataFrame -> DataFrame operators. None of them collects, reads the clock or writes."""
