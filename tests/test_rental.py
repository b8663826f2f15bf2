import pytest

from lakekit.plans import rental, rental_sql
from oracle import assert_same, data_root, duck

CASES = [
    (rental.rental_dimension_cuts, rental_sql.RENTAL_DIMENSION_CUTS_SQL),
    (rental.rental_data_tests, rental_sql.RENTAL_DATA_TESTS_SQL),
    (rental.booking_silver, rental_sql.BOOKING_SILVER_SQL),
    (rental.listing_silver, rental_sql.LISTING_SILVER_SQL),
    (rental.host_silver, rental_sql.HOST_SILVER_SQL),
    (rental.rental_obt, rental_sql.RENTAL_OBT_SQL),
    (rental.host_snapshot, rental_sql.HOST_SNAPSHOT_SQL),
    (rental.listing_snapshot, rental_sql.LISTING_SNAPSHOT_SQL),
    (rental.booking_snapshot, rental_sql.BOOKING_SNAPSHOT_SQL),
    (rental.rental_fact, rental_sql.RENTAL_FACT_SQL),
    (rental.rental_warehouse_refresh, rental_sql.RENTAL_WAREHOUSE_REFRESH_SQL),
    (rental.booking_host_as_of, rental_sql.BOOKING_HOST_AS_OF_SQL),
    (rental.booking_amount_test, rental_sql.BOOKING_AMOUNT_TEST_SQL),
    (rental.multi_night_bookings, rental_sql.MULTI_NIGHT_BOOKINGS_SQL),
    (rental.bookings_bronze_incremental, rental_sql.BOOKINGS_BRONZE_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)
