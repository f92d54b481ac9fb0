"""The nearest businesses of the same category, found without comparing all of them.

Places are points on a unit sphere, inside cubes whose width shrinks to a quarter from level to
level. Some members of the cubes around a place tell how far its nearest rivals can be at most, and
only cubes within that reach are searched. So few pairs are made that will not be among the nearest,
and they grow with the businesses, dense towns included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.categories import category_pieces
from ratelens.operators.common import one_per_key, rated
from ratelens.sources.storage import Scratch

EARTH_RADIUS_KM = 6371
FINEST = 24  # cubes halved so often are about 0.8 m wide
AXES = ("x", "y", "z")
SPOT = ["category", "latitude", "longitude"]
CUBE = ["category", "level", *[f"{axis}_cube" for axis in AXES]]


def _cube(value: Column, level: Column) -> Column:
    cubes = F.pow(F.lit(2.0), level)
    return F.floor(F.greatest(F.lit(0.0), F.least(cubes - 1, (value + 1) * cubes / 2)))


def _distance_km(a: str, b: str) -> Column:
    lat, lon = (F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) / 2 for c in ("latitude", "longitude"))
    slope = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude"))
    h = F.sin(lat) * F.sin(lat) + slope * F.sin(lon) * F.sin(lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _reach(in_cubes: DataFrame, k: int) -> DataFrame:
    """Per spot, a length within which ``k`` others lie, from up to ``4 * (k + 1)`` spots of each cube around it."""
    nth = F.row_number().over(Window.partitionBy(*CUBE).orderBy(F.xxhash64("latitude", "longitude")))
    some = in_cubes.withColumn("nth", nth).filter(F.col("nth") <= 4 * (k + 1))
    points = F.flatten(F.collect_list(F.array_repeat(F.struct(*AXES), F.size("ids"))))
    some = some.groupBy(*CUBE).agg(points.alias("points")).filter((F.size("points") > k) | (F.col("level") == 0))
    squares = F.transform("points", lambda p: sum((p[axis] - F.col(axis)) * (p[axis] - F.col(axis)) for axis in AXES))
    # The spot itself is the first. Categories with too few members are searched all over the globe.
    reach = F.coalesce(F.sqrt(F.get(F.sort_array(squares), F.lit(k))), F.lit(2.0)) + 1e-9
    return in_cubes.drop("ids").join(some, CUBE).groupBy(*SPOT, *AXES).agg(F.min(reach).alias("reach"))


def _nearest(spots: DataFrame, k: int) -> DataFrame:
    """Per spot, the ``k + 1`` nearest businesses of its category, those at the spot included."""
    level = F.col("level")
    in_cubes = spots.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST), F.lit(2))))
    in_cubes = in_cubes.withColumns({f"{axis}_cube": _cube(F.col(axis), level) for axis in AXES})

    # The finest cubes that are as wide as the reach.
    fitting = F.least(F.lit(FINEST), F.greatest(F.lit(0), 2 * F.floor(F.log2(2 / F.col("reach")) / 2))).cast("int")
    searching = _reach(in_cubes, k).withColumn("level", fitting)
    for axis in AXES:
        ends = [_cube(F.col(axis) + way * F.col("reach"), level) for way in (-1, 1)]
        searching = searching.withColumn(f"{axis}_cube", F.explode(F.sequence(*ends)))
    reach_km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.col("reach") / 2))
    own = searching.select(*CUBE, F.struct("latitude", "longitude").alias("here"), reach_km.alias("reach_km"))
    others = in_cubes.select(*CUBE, F.struct("latitude", "longitude").alias("there"), "ids")
    pairs = own.join(others, CUBE).withColumn("distance_km", _distance_km("here", "there")).filter("distance_km <= reach_km")
    pairs = pairs.select("category", "here.*", "distance_km", F.explode("ids").alias("competitor_id"))
    nth = F.row_number().over(Window.partitionBy(*SPOT).orderBy("distance_km", "competitor_id"))
    pairs = pairs.withColumn("nth", nth).filter(F.col("nth") <= k + 1)
    return pairs.groupBy(*SPOT).agg(F.collect_list(F.struct("distance_km", "competitor_id")).alias("near"))


def local_competitors(businesses: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """Per open business, its ``k`` nearest open rivals, however far away, and their ratings.

    Rivals share a category. Returns ``business_id, rank, competitor_id, distance_km,
    rated_reviews, avg_stars``; equal distances take the smaller id first. Businesses without a
    category or a valid place take no part.
    """
    places = one_per_key(businesses, "business_id", ["business_id", "is_open", "latitude", "longitude", "categories"])
    places = places.filter("is_open = 1 and latitude between -90 and 90 and longitude between -180 and 180").select(
        "business_id", "latitude", "longitude", F.explode(F.array_distinct(category_pieces(F.col("categories")))).alias("category")
    )
    scratch = Scratch(businesses.sparkSession, "business_places")
    places = scratch.keep(places)

    # Of many businesses at one spot, only the first k + 1 can be among anyone's nearest k.
    nth = F.row_number().over(Window.partitionBy(*SPOT).orderBy("business_id"))
    spots = places.withColumn("nth", nth).filter(F.col("nth") <= k + 1).groupBy(*SPOT).agg(F.collect_list("business_id").alias("ids"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spots = spots.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})

    near = places.join(_nearest(scratch.keep(spots), k), SPOT).groupBy("business_id").agg(F.flatten(F.collect_list("near")).alias("near"))
    rivals = F.filter(F.array_distinct("near"), lambda rival: rival["competitor_id"] != F.col("business_id"))
    found = near.select("business_id", F.posexplode(F.slice(F.sort_array(rivals), 1, k)).alias("place", "rival"))

    ratings = rated(reviews).groupBy(F.col("business_id").alias("competitor_id"))
    ratings = ratings.agg(F.count("*").alias("rated_reviews"), F.avg("stars").alias("avg_stars"))
    return found.select("business_id", (F.col("place") + 1).alias("rank"), "rival.competitor_id", "rival.distance_km").join(ratings, "competitor_id", "left").select(
        "business_id", "rank", "competitor_id", "distance_km", F.coalesce("rated_reviews", F.lit(0)).cast("long").alias("rated_reviews"), "avg_stars"
    )
