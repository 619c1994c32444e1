"""meteospark: a PySpark engine for city weather observations.

Raw HTTP responses of a weather service land in a dated raw zone. The library turns them
into typed observation tables, daily winners and means, text and HTML reports, data-health
reports and multi-day climate analyses. Every operator is a DataFrame -> DataFrame function
built from Spark's native expressions, so one job handles any number of cities and days.
"""

__version__ = "0.1.0"
