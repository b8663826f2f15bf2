"""Rental warehouse models: cleaned silver tables, the wide booking table,
versioned dimensions and the booking fact.

Silver models keep the newest copy per key (a grouped struct minimum, so a
listing with many bookings or a host with many versions is combined
map-side).  Dimensions keep every version with a validity interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import OPEN_END, newest_first_key, round_half_up, ts_lit
from lakekit.operators.asof import asof_lookup
from lakekit.operators.dedupe import pick_one_per_key
from lakekit.operators.incremental import scd2_versions

BOOKING_SILVER_COLUMNS = [
    "booking_id", "listing_id", "booking_date", "total_amount", "service_fee", "cleaning_fee", "booking_status",
    "created_at",
]
LISTING_SILVER_COLUMNS = [
    "listing_id", "host_id", "property_type", "room_type", "city", "country", "accommodates", "bedrooms",
    "bathrooms", "price_per_night", "price_per_night_tag", "created_at",
]
HOST_SILVER_COLUMNS = [
    "host_id", "host_name", "host_since", "is_superhost", "response_rate", "response_rate_quality", "created_at",
]
FACT_COLUMNS = [
    "booking_id", "listing_id", "host_id", "total_amount", "service_fee", "cleaning_fee", "accommodates",
    "bedrooms", "bathrooms", "price_per_night", "response_rate",
]


def latest_copy(df: DataFrame, key: str, ts: str = "created_at") -> DataFrame:
    """Newest copy per key (NULL timestamps oldest), ties by the smallest row."""
    return pick_one_per_key(df, [key], newest_first_key(ts))


def booking_totals(df: DataFrame) -> DataFrame:
    """``total_amount = nights x nightly amount`` to cents; fees carried, not added."""
    total = round_half_up(F.col("nights_booked").cast("decimal(20,0)") * F.col("booking_amount"), 2)
    return df.withColumn("total_amount", total).select(*BOOKING_SILVER_COLUMNS)


def listing_price_tag(df: DataFrame) -> DataFrame:
    """Price rounded half-up to a whole number: below 100 low, below 200 medium, else (NULL too) high."""
    whole = F.round(F.col("price_per_night"), 0)
    tag = F.when(whole < 100, "low").when(whole < 200, "medium").otherwise("high")
    return df.withColumn("price_per_night_tag", tag).select(*LISTING_SILVER_COLUMNS)


def host_response_quality(df: DataFrame) -> DataFrame:
    """Spaces in names become underscores; response rate banded into a quality label."""
    rate = F.col("response_rate")
    quality = F.when(rate > 95, "VERY GOOD").when(rate > 80, "GOOD").when(rate > 60, "FAIR").otherwise("POOR")
    return df.withColumns(
        {"host_name": F.replace(F.col("host_name"), F.lit(" "), F.lit("_")), "response_rate_quality": quality}
    ).select(*HOST_SILVER_COLUMNS)


def booking_silver(bookings: DataFrame) -> DataFrame:
    return booking_totals(latest_copy(bookings, "booking_id"))


def listing_silver(listings: DataFrame) -> DataFrame:
    return listing_price_tag(latest_copy(listings, "listing_id"))


def host_silver(hosts: DataFrame) -> DataFrame:
    return host_response_quality(latest_copy(hosts, "host_id"))


def one_big_table(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Bookings left-joined to their listing, then to the listing's host."""
    b = bookings.withColumnRenamed("created_at", "booking_created_at")
    listing = listings.withColumnRenamed("created_at", "listing_created_at")
    host = hosts.withColumnRenamed("created_at", "host_created_at")
    wide = b.join(listing, "listing_id", "left").join(host, "host_id", "left")
    return wide.select(
        "booking_id", "listing_id", "booking_date", "total_amount", "service_fee", "cleaning_fee", "booking_status",
        "booking_created_at", "host_id", "property_type", "room_type", "city", "country", "accommodates", "bedrooms",
        "bathrooms", "price_per_night", "price_per_night_tag", "listing_created_at", "host_name", "host_since",
        "is_superhost", "response_rate", "response_rate_quality", "host_created_at",
    )


def snapshot(rows: DataFrame, key: str, transform, columns: list[str]) -> DataFrame:
    """Every version of a key with its validity interval, attributes transformed like silver."""
    versions = scd2_versions(rows, key, "created_at", transform=transform)
    return versions.select(*[c for c in columns if c != "created_at"], "valid_from", "valid_to")


def host_snapshot(hosts: DataFrame) -> DataFrame:
    return snapshot(hosts, "host_id", host_response_quality, HOST_SILVER_COLUMNS)


def listing_snapshot(listings: DataFrame) -> DataFrame:
    return snapshot(listings, "listing_id", listing_price_tag, LISTING_SILVER_COLUMNS)


def booking_snapshot(bookings: DataFrame) -> DataFrame:
    return snapshot(bookings, "booking_id", booking_totals, BOOKING_SILVER_COLUMNS)


def star_fact(obt: DataFrame, listing_dim: DataFrame, host_dim: DataFrame) -> DataFrame:
    """Booking fact: three ids and eight measures, joined to the open dimension versions.

    Only open versions join (one per key), so no fact row multiplies.
    """
    open_end = ts_lit(OPEN_END)
    listings = listing_dim.where(F.col("valid_to") == open_end).select(F.col("listing_id").alias("_listing_key"))
    hosts = host_dim.where(F.col("valid_to") == open_end).select(F.col("host_id").alias("_host_key"))
    joined = obt.join(listings, F.col("listing_id") == F.col("_listing_key"), "left").join(
        hosts, F.col("host_id") == F.col("_host_key"), "left"
    )
    return joined.select(*FACT_COLUMNS)


def booking_host_as_of(bookings: DataFrame, listings: DataFrame, host_dim: DataFrame) -> DataFrame:
    """Each booking with the host version valid at its booking time."""
    with_host = bookings.select("booking_id", "booking_date", "listing_id").join(
        listings.select("listing_id", "host_id"), "listing_id", "left"
    )
    found = asof_lookup(
        with_host, host_dim, "host_id", "booking_date", "host_id", "valid_from",
        ["response_rate", "is_superhost", "response_rate_quality", "valid_from", "valid_to"],
        valid=F.col("_version.valid_to") > F.col("booking_date"),
    )
    return found.select(
        "booking_id", "booking_date", "listing_id", "host_id",
        F.col("_version.response_rate").alias("response_rate"),
        F.col("_version.is_superhost").alias("is_superhost"),
        F.col("_version.response_rate_quality").alias("response_rate_quality"),
        F.col("_version.valid_from").alias("version_from"),
    )


def extract_dimension(obt: DataFrame, key: str, columns: list[str], ts: str) -> DataFrame:
    """One row per non-NULL key of the wide table, the newest by ``ts`` (ties by smallest row)."""
    rows = obt.where(F.col(key).isNotNull()).select(key, *[c for c in columns if c != key], ts)
    return pick_one_per_key(rows, [key], newest_first_key(ts))
