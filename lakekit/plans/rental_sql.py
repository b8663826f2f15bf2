"""Reference SQL (DuckDB dialect) for the rental warehouse models.

The point-in-time host lookup is stated as a plain range join, an independent
check of the ordered as-of scan the job uses.
"""


BOOKING_ORDER = (
    "booking_id NULLS LAST, listing_id NULLS LAST, booking_date NULLS LAST, nights_booked NULLS LAST, "
    "booking_amount NULLS LAST, cleaning_fee NULLS LAST, service_fee NULLS LAST, booking_status NULLS LAST, "
    "created_at NULLS LAST"
)
LISTING_ORDER = (
    "listing_id NULLS LAST, host_id NULLS LAST, property_type NULLS LAST, room_type NULLS LAST, city NULLS LAST, "
    "country NULLS LAST, accommodates NULLS LAST, bedrooms NULLS LAST, bathrooms NULLS LAST, "
    "price_per_night NULLS LAST, created_at NULLS LAST"
)
HOST_ORDER = (
    "host_id NULLS LAST, host_name NULLS LAST, host_since NULLS LAST, is_superhost NULLS LAST, "
    "response_rate NULLS LAST, created_at NULLS LAST"
)

_BOOKING_COLS = """booking_id, listing_id, booking_date,
       CAST(ROUND(CAST(nights_booked AS DECIMAL(20,0)) * booking_amount, 2) AS DECIMAL(18,2)) AS total_amount,
       service_fee, cleaning_fee, booking_status"""
_LISTING_COLS = """listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms,
       price_per_night,
       CASE WHEN ROUND(price_per_night, 0) < 100 THEN 'low' WHEN ROUND(price_per_night, 0) < 200 THEN 'medium'
            ELSE 'high' END AS price_per_night_tag"""
_HOST_COLS = """host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost, response_rate,
       CASE WHEN response_rate > 95 THEN 'VERY GOOD' WHEN response_rate > 80 THEN 'GOOD'
            WHEN response_rate > 60 THEN 'FAIR' ELSE 'POOR' END AS response_rate_quality"""


def _latest(table: str, key: str, order: str) -> str:
    return (
        f"(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY created_at DESC NULLS LAST, "
        f"{order}) AS rn FROM {table}) WHERE rn = 1)"
    )


def _versions(table: str, key: str, order: str, cols: str) -> str:
    return f"""(
  SELECT {cols}, created_at AS valid_from,
         COALESCE(LEAD(created_at) OVER (PARTITION BY {key} ORDER BY created_at),
                  TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key}, created_at ORDER BY {order}) AS rn
        FROM {table} WHERE {key} IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1
)"""


SILVER_CTES = f"""
bs AS (SELECT {_BOOKING_COLS}, created_at FROM {_latest('bookings', 'booking_id', BOOKING_ORDER)}),
ls AS (SELECT {_LISTING_COLS}, created_at FROM {_latest('listings', 'listing_id', LISTING_ORDER)}),
hs AS (SELECT {_HOST_COLS}, created_at FROM {_latest('hosts', 'host_id', HOST_ORDER)})
"""

BOOKING_SILVER_SQL = f"WITH {SILVER_CTES} SELECT * FROM bs"
LISTING_SILVER_SQL = f"WITH {SILVER_CTES} SELECT * FROM ls"
HOST_SILVER_SQL = f"WITH {SILVER_CTES} SELECT * FROM hs"

_OBT = """
SELECT b.booking_id, b.listing_id, b.booking_date, b.total_amount, b.service_fee, b.cleaning_fee, b.booking_status,
       b.created_at AS booking_created_at, l.host_id, l.property_type, l.room_type, l.city, l.country,
       l.accommodates, l.bedrooms, l.bathrooms, l.price_per_night, l.price_per_night_tag,
       l.created_at AS listing_created_at, h.host_name, h.host_since, h.is_superhost, h.response_rate,
       h.response_rate_quality, h.created_at AS host_created_at
FROM bs b LEFT JOIN ls l ON b.listing_id = l.listing_id LEFT JOIN hs h ON l.host_id = h.host_id
"""

RENTAL_OBT_SQL = f"WITH {SILVER_CTES} {_OBT}"

HOST_SNAPSHOT_SQL = f"SELECT * FROM {_versions('hosts', 'host_id', HOST_ORDER, _HOST_COLS)}"
LISTING_SNAPSHOT_SQL = f"SELECT * FROM {_versions('listings', 'listing_id', LISTING_ORDER, _LISTING_COLS)}"
BOOKING_SNAPSHOT_SQL = f"SELECT * FROM {_versions('bookings', 'booking_id', BOOKING_ORDER, _BOOKING_COLS)}"

RENTAL_FACT_SQL = f"""
WITH {SILVER_CTES}, obt AS ({_OBT})
SELECT booking_id, listing_id, host_id, total_amount, service_fee, cleaning_fee, accommodates, bedrooms, bathrooms,
       price_per_night, response_rate
FROM obt
"""

RENTAL_WAREHOUSE_REFRESH_SQL = RENTAL_FACT_SQL

BOOKING_HOST_AS_OF_SQL = f"""
WITH {SILVER_CTES}, hv AS {_versions('hosts', 'host_id', HOST_ORDER, _HOST_COLS)}
SELECT b.booking_id, b.booking_date, b.listing_id, l.host_id, v.response_rate, v.is_superhost,
       v.response_rate_quality, v.valid_from AS version_from
FROM bs b LEFT JOIN ls l ON b.listing_id = l.listing_id
LEFT JOIN hv v ON v.host_id = l.host_id AND v.valid_from <= b.booking_date AND b.booking_date < v.valid_to
"""

BOOKING_AMOUNT_TEST_SQL = "SELECT * FROM bookings WHERE booking_amount < 200"

MULTI_NIGHT_BOOKINGS_SQL = """
SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount FROM bookings WHERE nights_booked > 1
"""

BOOKINGS_BRONZE_INCREMENTAL_SQL = """
WITH r1 AS (SELECT *, 1 AS load_run FROM bookings WHERE booking_date < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
m AS (SELECT COALESCE(MAX(created_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS hw FROM r1)
SELECT * FROM r1
UNION ALL
SELECT b.*, 2 FROM bookings b, m
WHERE NOT (b.booking_date < TIMESTAMPTZ '2026-04-01 00:00:00+00') AND b.created_at > m.hw
"""

RENTAL_DIMENSION_CUTS_SQL = f"""
WITH {SILVER_CTES}, obt AS ({_OBT})
SELECT DISTINCT host_id, host_name, host_since, is_superhost, response_rate_quality, host_created_at
FROM obt WHERE host_id IS NOT NULL
"""


def _data_test(test: str, model: str, column: str, failing: str, on_failure: str = "FAILED") -> str:
    return f"""
SELECT '{test}' AS test_name, '{model}' AS model, '{column}' AS column_name, COUNT(*) AS failures,
       CASE WHEN COUNT(*) = 0 THEN 'PASSED' ELSE '{on_failure}' END AS status FROM ({failing})
"""


_MODELS = {"bs": ("booking_silver", "booking_id"), "ls": ("listing_silver", "listing_id"), "hs": ("host_silver", "host_id")}
RENTAL_DATA_TESTS_SQL = f"WITH {SILVER_CTES}" + "UNION ALL".join(
    [_data_test("unique", m, k, f"SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1") for t, (m, k) in _MODELS.items()]
    + [_data_test("not_null", m, k, f"SELECT 1 FROM {t} WHERE {k} IS NULL") for t, (m, k) in _MODELS.items()]
    + [_data_test("not_null", m, c, f"SELECT 1 FROM {t} WHERE {c} IS NULL") for t, m, c in (("bs", "booking_silver", "listing_id"), ("ls", "listing_silver", "host_id"))]
    + [_data_test("relationships", m, c, f"SELECT 1 FROM {t} WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{c} = {t}.{c})")
       for t, m, c, parent in (("bs", "booking_silver", "listing_id", "ls"), ("ls", "listing_silver", "host_id", "hs"))]
    + [_data_test("minimum_amount", "bookings", "booking_amount", BOOKING_AMOUNT_TEST_SQL, "WARNING")]
)
