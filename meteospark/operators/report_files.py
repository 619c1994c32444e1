"""The daily report as HTML files of bounded size, with an index of the cities in each.

Cities whose names differ only in case are one choice of the filter, so their rows share a file. A
day's choices are packed into files in alphabetical order, a new file starting after about
``page_size`` rows. Files are written line by line, so no task ever holds a whole one in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteospark.operators import report
from meteospark.plans.daily_job import new_attempt
from meteospark.session import cut_lineage

FILES, INDEX = "files", "index"


def assign_files(display: DataFrame, page_size: int = report.PAGE_SIZE) -> DataFrame:
    """``(run_date, choice, rows_shown, file)``: the file number of each choice of each day."""
    choices = display.groupBy("run_date", F.lower("city").alias("choice")).agg(F.count("*").alias("rows_shown"))
    before = Window.partitionBy("run_date").orderBy("choice").rowsBetween(Window.unboundedPreceding, -1)
    started = F.coalesce(F.sum("rows_shown").over(before), F.lit(0))
    return choices.withColumn("file", F.floor(started / page_size).cast("int"))


def report_lines(display: DataFrame, texts: DataFrame, files: DataFrame) -> DataFrame:
    """``(run_date, file, section, place, name, value)``: the lines of all files, in the order of these columns."""
    rows = display.withColumn("choice", F.lower("city")).join(files, ["run_date", "choice"])
    order = lambda section, place, name: [F.lit(section).alias("section"), place.cast("long").alias("place"), name.alias("name")]
    none = F.lit(0), F.lit("")
    heads = files.select("run_date", "file").distinct().join(texts, "run_date", "left")
    top = heads.select("run_date", "file", *order(0, *none), report.page_top(F.col("file"), F.col("text")).alias("value"))
    options = rows.groupBy("run_date", "file", "city").agg(F.min("seq").alias("first")).select(
        "run_date", "file", *order(1, F.col("first"), F.col("city")), report.option("city").alias("value"))
    table = heads.select("run_date", "file", *order(2, *none), F.lit(report.TABLE_TOP).alias("value"))
    body = rows.select("run_date", "file", *order(3, F.col("seq"), F.col("source_key")), report.table_row().alias("value"))
    end = heads.select("run_date", "file", *order(4, *none), F.lit(report.PAGE_END).alias("value"))
    return top.unionByName(options).unionByName(table).unionByName(body).unionByName(end)


def publish_report(display: DataFrame, texts: DataFrame, root: str, page_size: int = report.PAGE_SIZE) -> DataFrame:
    """Write the reports of all days in ``display`` below ``root`` and return the index of all days there,
    ``(run_date, city, rows_shown, file)``; ``file`` is a path below ``root``.

    The index is stored too, as a table by run date. It is written last and replaces only the days
    given, and files have new names each time, so readers of the index always find theirs.
    """
    spark, attempt = display.sparkSession, new_attempt()
    display = cut_lineage(display, "display")
    files = cut_lineage(assign_files(display, page_size), "report-files")
    place = ["run_date", "file"]
    folder = f"{root.rstrip('/')}/{FILES}/attempt={attempt}"
    report_lines(display, texts, files).repartition(*place).sortWithinPartitions(*place, "section", "place", "name").select(
        *place, "value").write.partitionBy(*place).text(folder)
    cities = display.select("run_date", "city", F.lower("city").alias("choice")).distinct().join(files, ["run_date", "choice"])
    if files.isEmpty():
        return cities.select("run_date", "city", "rows_shown", F.col("file").cast("string"))
    # Only paths are read here, no contents.
    written = spark.read.format("binaryFile").load(folder).select(*place, F.regexp_extract("path", rf"({FILES}/attempt=[^/]+/.*)$", 1).alias("path"))
    index = cities.join(written, place).select("run_date", "city", "rows_shown", F.col("path").alias("file"))
    path = f"{root.rstrip('/')}/{INDEX}"
    index.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    columns = ["run_date", "city", "rows_shown", "file"]
    return spark.read.schema("run_date date, city string, rows_shown long, file string").parquet(path).select(*columns)
