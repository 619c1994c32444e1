"""Which city was meant by a text that names none.

Two texts at most k edits apart share a piece: of k + 1 pieces of the one, at least one stands unchanged in the
other, moved by k places at most. Texts meet on such pieces only, and the edit distance is computed for those pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.session import cut_lineage


def plain_form(text: Column | str) -> Column:
    """Lower-cased, without outer spaces, and with one space for each inner run of them."""
    return F.regexp_replace(F.trim(F.lower(text)), " +", " ")


def _pieces(text: str, edits: int) -> Column:
    """The ``edits`` + 1 pieces of a text, each with its number and the text's length."""
    size, k = F.char_length(text), edits + 1
    start = lambda i: F.floor(size * i / k).cast("int")
    return F.array(*[F.struct(size.alias("size"), F.lit(i).alias("piece"), F.substring(text, start(i) + 1, start(i + 1) - start(i)).alias("part"))
                     for i in range(k)])


def _matching_pieces(text: str, edits: int) -> Column:
    """All pieces that a text within ``edits`` of this one could share with it."""
    own, k, found = F.char_length(text), edits + 1, []
    for longer in range(-edits, edits + 1):
        size = own + longer
        start = lambda i, size=size: F.floor(size * i / k).cast("int")
        for i in range(k):
            for shift in range(-edits, edits + 1):
                at, length = start(i) + shift, start(i + 1) - start(i)
                found.append(F.when((size >= 0) & (at >= 0) & (at + length <= own), F.struct(
                    size.alias("size"), F.lit(i).alias("piece"), F.substring(text, at + 1, length).alias("part"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def suggest_cities(typed: DataFrame, cities: DataFrame, edits: int = 2) -> DataFrame:
    """``(typed_text, suggested_city, edits)`` for each different ``text`` of ``typed`` that is no ``city``.

    The suggestion needs the fewest edits from the text to the city's name or its first words; then the shorter
    name wins, then the smaller. It is null if more than ``edits`` are needed. Texts that are empty, 'all' or a
    city's name in another case need none and are left out."""
    known = cut_lineage(cities.select("city").where("city is not null").distinct(), "cities")
    texts = typed.select("text", plain_form("text").alias("plain"), F.lower("text").alias("lowered")).where(
        "plain not in ('', 'all')").distinct()
    names = known.select(F.lower("city").alias("lowered")).distinct()
    texts = cut_lineage(texts.join(names, "lowered", "left_anti").select("text", "plain"), "typed-texts")

    # Many cities may begin alike, but only the shortest of them can be suggested for that beginning.
    words = F.split(plain_form("city"), " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    named = cut_lineage(known.select("city", F.explode(beginnings).alias("name")).groupBy("name").agg(
        F.min(F.struct(F.char_length("city").alias("length"), "city")).alias("best")), "city-names")

    asked = texts.select("plain").distinct().select("plain", F.inline(_matching_pieces("plain", edits)))
    offered = named.select("name", "best", F.inline(_pieces("name", edits)))
    distance = F.levenshtein(F.col("plain"), F.col("name"), edits)
    nearest = asked.join(offered, ["size", "piece", "part"]).withColumn("edits", distance).where("edits >= 0").groupBy("plain").agg(
        F.min(F.struct("edits", "best")).alias("found"))
    return texts.join(nearest, "plain", "left").select(
        F.col("text").alias("typed_text"), F.col("found.best.city").alias("suggested_city"), F.col("found.edits").cast("long").alias("edits"))
