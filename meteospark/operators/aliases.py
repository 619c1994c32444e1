"""Alias groups of requested city keys, linked through the service names they resolve to.

The graph is bipartite: source keys on one side, service city names on the other, one edge
per distinct (source_key, city) pair. Nodes are pairs (side, name) with the keys' side first,
so the smallest node of a component is its smallest key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.operators.graph import connected_components
from meteospark.operators.landing import with_source_key


def alias_components(flat: DataFrame) -> DataFrame:
    """Per source key: its component (smallest key of the component in binary order) and
    the numbers of distinct keys and city names in that component."""
    side = lambda n, name: F.struct(F.lit(n).alias("side"), F.col(name).alias("name"))
    edges = flat.where("source_key is not null and city is not null").select(
        side(0, "source_key").alias("a"), side(1, "city").alias("b"))
    nodes = connected_components(edges)
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node.side") == 0).alias("keys_in_component"),
        F.count_if(F.col("node.side") == 1).alias("cities_in_component"))
    return nodes.where("node.side = 0").join(sizes, "component").select(
        F.col("node.name").alias("source_key"), F.col("component.name").alias("component"),
        "keys_in_component", "cities_in_component")


def city_alias_resolution(raw: DataFrame, flat: DataFrame) -> DataFrame:
    """Per spelling of a requested city its source key, alias component and place: the city name
    that most observations of the component carry (ties: the smallest name). Spellings that
    never gave an observation have neither component nor place."""
    components = alias_components(flat).select("source_key", "component")
    votes = flat.groupBy("source_key", "city").agg(F.count("*").alias("n")).join(components, "source_key").groupBy(
        "component", "city").agg(F.sum("n").alias("n"))
    places = votes.groupBy("component").agg(F.min(F.struct(F.negate("n").alias("order"), "city"))["city"].alias("place"))
    spellings = with_source_key(raw.select("requested_city").distinct())
    return spellings.join(components.join(places, "component"), "source_key", "left").select(
        "requested_city", "source_key", "component", "place")
