"""Location matching and station clustering by distance in degrees.

Pairs within a distance are found with a grid equi-join: every point is put in
a square cell at least as wide as the distance, and each location is compared
only with the points of its own and the eight neighbouring cells. That is a
hash join on cell ids, never a cross join, and the number of candidates per
location depends on how dense the points are, not on how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.operators.fact import derive_fact_columns, baseline_value
from wxfact.operators.partitioning import materialize, shuffled

_NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def _cell_size(degrees: float) -> float:
    # Slightly wider than the distance, so a pair at exactly that distance is never two cells apart.
    return max(float(degrees), 1e-9) * (1 + 1e-6)


def distance_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Plain Euclidean distance in degrees."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def pairs_within(
    left: DataFrame, right: DataFrame, degrees: float, left_names=("lat_a", "lon_a"), right_names=("lat_b", "lon_b")
) -> DataFrame:
    """All (left, right) pairs of locations at most ``degrees`` apart, with ``distance_deg``.

    ``left`` and ``right`` hold columns named by ``left_names`` and ``right_names``
    (latitude, longitude) plus any payload.
    """
    size = _cell_size(degrees)
    la, lo = left_names
    ra, ro = right_names
    probes = left.withColumn("_shift", F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in _NEIGHBOURS])))
    probes = probes.select(
        "*",
        (_cell(F.col(la), size) + F.col("_shift")[0]).alias("_cy"),
        (_cell(F.col(lo), size) + F.col("_shift")[1]).alias("_cx"),
    ).drop("_shift")
    cells = right.select("*", _cell(F.col(ra), size).alias("_cy"), _cell(F.col(ro), size).alias("_cx"))
    joined = probes.join(cells, ["_cy", "_cx"]).drop("_cy", "_cx")
    d = distance_deg(F.col(la), F.col(lo), F.col(ra), F.col(ro))
    return joined.withColumn("distance_deg", d).where(F.col("distance_deg") <= F.lit(float(degrees)))


def nearest_point_match(obs_locations: DataFrame, point_locations: DataFrame, degrees: float = 0.05) -> DataFrame:
    """For each observed location, the nearest point location within ``degrees``.

    Inputs hold ``latitude`` and ``longitude``; duplicates and nulls are dropped
    first. Ties go to the smaller solar latitude, then longitude.
    """
    obs = (
        obs_locations.select(F.col("latitude").alias("obs_latitude"), F.col("longitude").alias("obs_longitude"))
        .where(F.col("obs_latitude").isNotNull() & F.col("obs_longitude").isNotNull())
        .distinct()
    )
    points = (
        point_locations.select(
            F.col("latitude").alias("solar_latitude"), F.col("longitude").alias("solar_longitude")
        )
        .where(F.col("solar_latitude").isNotNull() & F.col("solar_longitude").isNotNull())
        .distinct()
    )
    pairs = pairs_within(
        obs, points, degrees, ("obs_latitude", "obs_longitude"), ("solar_latitude", "solar_longitude")
    )
    best = F.min(F.struct("distance_deg", "solar_latitude", "solar_longitude"))
    return pairs.groupBy("obs_latitude", "obs_longitude").agg(best.alias("b")).select(
        "obs_latitude",
        "obs_longitude",
        F.col("b.solar_latitude").alias("solar_latitude"),
        F.col("b.solar_longitude").alias("solar_longitude"),
        F.col("b.distance_deg").alias("distance_deg"),
    )


def tolerant_fact(obs: DataFrame, solar: DataFrame, degrees: float = 0.05) -> DataFrame:
    """Fact rows joining each observation to the solar rows of its nearest point within tolerance.

    The location match is small (one row per observed location) and is
    computed once; observations are joined to it on their location, then to
    the solar rows on the matched location and the hour.
    """
    match = nearest_point_match(obs, solar, degrees)
    o = obs.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp_utc").isNotNull()
    ).select("timestamp_utc", "latitude", "longitude", "air_temp_c", "wind_speed_kmh")
    o = o.join(
        match.select(
            F.col("obs_latitude").alias("latitude"),
            F.col("obs_longitude").alias("longitude"),
            "solar_latitude",
            "solar_longitude",
        ),
        ["latitude", "longitude"],
    )
    s = solar.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp_utc").isNotNull()
    ).select(
        "timestamp_utc",
        F.col("latitude").alias("solar_latitude"),
        F.col("longitude").alias("solar_longitude"),
        "ghi_wm2",
        "dni_wm2",
        "dif_wm2",
    )
    joined = o.join(shuffled(s), ["solar_latitude", "solar_longitude", "timestamp_utc"])
    return derive_fact_columns(joined, baseline_value(obs), extra=["solar_latitude", "solar_longitude"])


def nearest_in_time(left: DataFrame, right: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Each ``left`` row with the ``right`` row of equal ``keys`` nearest to it in time, as the struct ``partner``.

    Both have ``timestamp_utc``. Partners are at most ``minutes`` away; of two
    equally near ones the earlier is taken. Both sides are merged into one ordered
    series for each key, in which the partners stand next to the row, so no pairs are
    listed. A series is as long as the calendar has hours.
    """
    one, other = F.struct(*left.columns), F.struct(*right.columns)
    at, span = F.unix_micros("timestamp_utc"), minutes * 60_000_000
    sides = left.select(*keys, at.alias("_at"), one.alias("_row"), F.lit(None).cast(right.select(other).schema[0].dataType).alias("partner"))
    both = sides.unionByName(right.select(*keys, at.alias("_at"), other.alias("partner")), allowMissingColumns=True)
    series = Window.partitionBy(*keys).orderBy("_at")
    nearest = both.withColumns(
        {
            "_before": F.last("partner", ignorenulls=True).over(series.rangeBetween(-span, 0)),
            "_after": F.first("partner", ignorenulls=True).over(series.rangeBetween(0, span)),
        }
    ).where(F.col("_row").isNotNull())
    ahead = F.unix_micros("_after.timestamp_utc") - F.col("_at")
    behind = F.col("_at") - F.unix_micros("_before.timestamp_utc")
    partner = F.when(F.col("_before").isNull() | (ahead < behind), F.col("_after")).otherwise(F.col("_before"))
    return nearest.select("_row.*", partner.alias("partner")).where(F.col("partner").isNotNull())


def nearest_hour_fact(current: DataFrame, solar: DataFrame, match: DataFrame, minutes: int = 30) -> DataFrame:
    """Fact rows joining each current observation to the nearest solar hour of its matched point.

    ``solar`` has one row per location and hour, ``match`` is what
    ``nearest_point_match`` returns.
    """
    places = match.select(
        F.col("obs_latitude").alias("latitude"), F.col("obs_longitude").alias("longitude"), "solar_latitude", "solar_longitude"
    )
    o = current.select("timestamp_utc", "latitude", "longitude", "air_temp_c", "wind_speed_kmh").join(places, ["latitude", "longitude"])
    s = solar.select("timestamp_utc", F.col("latitude").alias("solar_latitude"), F.col("longitude").alias("solar_longitude"), "ghi_wm2", "dni_wm2", "dif_wm2")
    joined = nearest_in_time(o, s, ["solar_latitude", "solar_longitude"], minutes)
    rows = joined.select(*o.columns, "partner.ghi_wm2", "partner.dni_wm2", "partner.dif_wm2", F.col("partner.timestamp_utc").alias("solar_timestamp_utc"))
    return derive_fact_columns(rows, baseline_value(current), extra=["solar_timestamp_utc", "solar_latitude", "solar_longitude"])


def station_proximity_clusters(stations: DataFrame, radius: float = 0.5) -> DataFrame:
    """Connected components of stations linked when at most ``radius`` degrees apart.

    Links come from the grid join. Components are found by label propagation:
    every station starts with its own id as label; each round it takes the
    smallest label among itself and its linked stations, then the label of its
    label (pointer jumping, which roughly halves long chains per round). Rounds
    repeat until no label changes. Each round's labels are checkpointed to the
    shared folder, so the plan stays short and a lost executor only repeats one
    round. ``cluster_id`` is the smallest station id of the component.
    """
    nodes = stations.select(
        F.col("station_id").cast("long").alias("station_id"), "latitude", "longitude"
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    a = nodes.select(F.col("station_id").alias("src"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"))
    b = nodes.select(F.col("station_id").alias("dst"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"))
    edges = materialize(
        pairs_within(a, b, radius).where(F.col("src") != F.col("dst")).select("src", "dst")
    )
    labels = materialize(nodes.select("station_id", F.col("station_id").alias("label")))
    while True:
        offers = edges.join(labels.withColumnRenamed("station_id", "dst"), "dst").select(
            F.col("src").alias("station_id"), "label"
        )
        spread_min = labels.unionByName(offers).groupBy("station_id").agg(F.min("label").alias("label"))
        jumped = spread_min.join(
            spread_min.select(F.col("station_id").alias("label"), F.col("label").alias("label_of_label")),
            "label",
            "left",
        ).select("station_id", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
        updated = materialize(jumped)
        changed = updated.join(labels.withColumnRenamed("label", "old"), "station_id").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "station_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
