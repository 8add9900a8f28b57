"""Pairs of events close in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def _position(latitude: Column, longitude: Column) -> list[Column]:
    """Kilometres from the Earth's centre along three axes: no seams at date line or poles."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon) * EARTH_KM, F.cos(lat) * F.sin(lon) * EARTH_KM, F.sin(lat) * EARTH_KM]


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere of the Earth's mean radius (haversine formula)."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b))]
    chord = half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1]
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def followers(events: DataFrame, event_id: str, micros: str, latitude: str, longitude: str,
              max_micros: int, max_km: float) -> DataFrame:
    """(first, second, micros_after, km): events that follow another within time and distance.

    Space is cut into cubes and time into slots, each twice as long as the reach. An event is
    placed in its own cube and slot as a follower, and as a leader in all those that its reach
    touches: at most two along each axis. So a follower meets each leader once, in an equality
    join, and a busy place is spread over its time slots. The distance along a cube's axes is never
    more than that on the sphere, so none is missed.
    """
    axes = _position(F.col(latitude), F.col(longitude))
    reach, slot = max_km * 1.0001, 2 * max_micros
    names = ("x", "y", "z")

    def cube(value: Column) -> Column:
        return F.floor(value / (2 * reach)).cast("long")

    def touched(low: Column, high: Column) -> Column:
        return F.explode(F.array_distinct(F.array(low, high)))

    columns = [F.col(event_id).alias("id"), F.col(micros).alias("at"), F.col(latitude).alias("lat"), F.col(longitude).alias("lon")]
    second = events.select(*columns, *[cube(axis).alias(name) for name, axis in zip(names, axes)]).withColumn(
        "slot", F.floor(F.col("at") / slot))
    first = events.select(*columns, *[axis.alias(f"_{name}") for name, axis in zip(names, axes)])
    for name in names:
        first = first.withColumn(name, touched(cube(F.col(f"_{name}") - reach), cube(F.col(f"_{name}") + reach))).drop(f"_{name}")
    first = first.withColumn("slot", touched(F.floor(F.col("at") / slot), F.floor((F.col("at") + max_micros) / slot)))

    a, b = first.alias("a"), second.alias("b")
    same_cell = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in (*names, "slot")]
    after = F.col("b.at") - F.col("a.at")
    km = great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    near = a.join(b, same_cell).where((after > 0) & (after <= max_micros))
    return near.select(F.col("a.id").alias("first"), F.col("b.id").alias("second"), after.alias("micros_after"), km.alias("km")).where(
        F.col("km") <= max_km)
