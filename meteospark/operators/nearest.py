"""Temperatures of cities that could not be read, taken from the nearest city that could.

Places are points of a unit sphere in cubic cells. A search looks at the cells around a place, first
small ones and then ever larger ones, and ends once the nearest place found is closer than a
cell's edge, as no place outside those cells can be nearer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.jsonpayload import accept_repeated_members, field, is_number_type, parse_wrapped, type_name, unwrap_single_value
from meteospark.session import cut_lineage

RADIUS_KM = 6371.0
#: Edges of the cells, in radii; the last reach around the sphere.
EDGES = (0.005, 0.04, 0.3, 2.1)
PLAUSIBLE_TEMP = (-90.0, 60.0)


def document_places(kept: DataFrame) -> DataFrame:
    """``(source_key, lat, lon)``: the place in each key's document of the greatest run date that
    has one. Longitude 180 becomes -180, and poles have longitude 0.

    The members leave through a one-row generator, which Catalyst does not push filters below, so
    each payload is parsed once and not again for every condition on its place."""
    accept_repeated_members(kept)
    docs = kept.select("run_date", "source_key", parse_wrapped("payload").alias("w")).select(
        "run_date", "source_key", unwrap_single_value(F.col("w")).alias("doc"))
    members = docs.select("run_date", "source_key", *[field(F.col("doc"), f"$.coord.{m}").alias(m) for m in ("lat", "lon")])
    number = lambda m: F.when(is_number_type(type_name(F.col(m))), F.try_variant_get(m, "$", "double"))
    typed = members.select(F.inline(F.array(F.struct("run_date", "source_key", number("lat").alias("lat"), number("lon").alias("lon")))))
    lat, lon = F.col("lat"), F.col("lon")
    latest = typed.where(lat.between(-90, 90) & lon.between(-180, 180)).groupBy("source_key").agg(
        F.max(F.struct("run_date", "lat", "lon")).alias("p"))
    lat, lon = F.col("p.lat"), F.col("p.lon")
    return latest.select("source_key", lat.alias("lat"), F.when(F.abs(lat) == 90, 0.0).when(lon == 180, -180.0).otherwise(lon).alias("lon"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance, rounded to millimetres so that equal distances compare as equal."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    square = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), square))), 6)


def _cells(edge: float, around: bool) -> Column:
    """The cell of a place, or that and its 26 neighbours."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    own = [F.floor(a / edge) for a in axes]
    if not around:
        return F.struct(*[c.alias(n) for c, n in zip(own, "xyz")])
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.explode(F.array(*[F.struct(*[(c + s).alias(n) for c, s, n in zip(own, step, "xyz")]) for step in steps]))


def nearest(wanted: DataFrame, donors: DataFrame, group: str) -> DataFrame:
    """For each row ``(group, key, lat, lon)`` of ``wanted`` the nearest of ``donors`` in its group:
    ``(group, key, donor_key, km)``. The smallest key wins among equally near ones. Rows of groups
    without donors are left out."""
    # Of donors in one place only the smallest key can win; those asking from one place share the search.
    places = cut_lineage(donors.groupBy(group, "lat", "lon").agg(F.min("key").alias("donor_key")), "donor-places")
    asked = wanted.join(places.select(group).distinct(), group, "left_semi")
    open_, found = cut_lineage(asked.select(group, "lat", "lon").distinct(), "asking-places"), []
    for edge in EDGES:
        cell = [group, "cell"]
        near = places.select(group, _cells(edge, False).alias("cell"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "donor_key")
        km = distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
        best = open_.select(group, "lat", "lon", _cells(edge, True).alias("cell")).join(near, cell).groupBy(group, "lat", "lon").agg(
            F.min(F.struct(km.alias("km"), "donor_key")).alias("best"))
        # A chord is shorter than its arc, and a millimetre covers the rounding.
        sure = F.lit(edge == EDGES[-1]) | (F.col("best.km") + 1e-6 < edge * RADIUS_KM)
        found.append(cut_lineage(best.where(sure), "nearest"))
        open_ = cut_lineage(open_.join(found[-1], [group, "lat", "lon"], "left_anti"), "asking-places")
        if open_.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return asked.join(every, [group, "lat", "lon"]).select(group, "key", "best.donor_key", "best.km")


def estimate_missing_cities(unresolved: DataFrame, places: DataFrame, numeric: DataFrame) -> DataFrame:
    """For each unresolved (run_date, source_key) with a known place, the temperature of the nearest
    located key with a plausible one that day."""
    readings = numeric.where(F.col("temp").between(*PLAUSIBLE_TEMP)).select(
        "run_date", F.col("source_key").alias("donor_key"), F.col("city").alias("donor_city"), F.col("temp").alias("estimated_temp"))
    located = places.withColumnRenamed("source_key", "key")
    wanted = unresolved.select("run_date", F.col("source_key").alias("key")).join(located, "key")
    donors = readings.select("run_date", F.col("donor_key").alias("key")).join(located, "key")
    return nearest(wanted, donors, "run_date").join(readings, ["run_date", "donor_key"]).select(
        "run_date", F.col("key").alias("source_key"), "donor_key", "donor_city", "estimated_temp", F.round("km").cast("bigint").alias("distance_km"))
