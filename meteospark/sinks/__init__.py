"""Writers for the published, date-partitioned datasets."""
