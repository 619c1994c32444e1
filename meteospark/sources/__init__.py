"""Readers: the collector's tables, the dated raw zone and the weather service."""
