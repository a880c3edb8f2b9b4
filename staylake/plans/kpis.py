"""The seven presentation-layer KPIs.

Each KPI is a function of curated DataFrames (see ``operators.cleaning.curate_table``).
Week and month keys are calendar numbers without the year, so all years are
merged into one bucket per week or month; a NULL date forms its own group.

Scale notes:

* Every aggregate is partial-then-final, so heavy keys (a hot listing, a
  power booker) are combined map-side before the shuffle.
* ``popular_cities`` counts bookings per (listing, week) *before* the join with
  the attribute table, so the join sees at most 53 rows per listing however
  skewed bookings are, and Catalyst/AQE may broadcast whichever side is small.
* ``repeat_customers`` uses the bucketed ordered scan of ``operators.ordered``
  instead of a window over all of a user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import iso_week
from staylake.functions.numeric import exact_mean_rounded
from staylake.operators.cleaning import CURATED_APARTMENTS_SQL as _CA
from staylake.operators.cleaning import CURATED_ATTRIBUTE_KEYS_SQL as _CAT
from staylake.operators.cleaning import CURATED_BOOKINGS_SQL as _CB
from staylake.operators.cleaning import filter_active, filter_confirmed
from staylake.operators.ordered import month_bucket, with_neighbor
from staylake.schemas import CONFIRMED, DAYS_PER_MONTH, REPEAT_WINDOW_DAYS

KPI_NAMES = (
    "average_listing_price",
    "occupancy_rate",
    "popular_cities",
    "top_listings",
    "bookings_per_user",
    "avg_booking_duration",
    "repeat_customers",
)


def average_listing_price(apartments: DataFrame) -> DataFrame:
    """Mean price of active listings by ISO week of creation, rounded half up to cents."""
    return mean_per_week(listing_prices(apartments), "average_listing_price")


def listing_prices(apartments: DataFrame) -> DataFrame:
    """``(week, s, n)``: sum and number of the prices of active listings by ISO week of creation."""
    return (filter_active(apartments).groupBy(iso_week("listing_created_on").alias("week"))
            .agg(F.sum("price").alias("s"), F.count("price").alias("n")))


def mean_per_week(sums: DataFrame, name: str) -> DataFrame:
    """The exact mean ``s / n`` of each week, rounded half up to 2 places."""
    return sums.select("week", exact_mean_rounded(F.col("s"), F.col("n")).alias(name))


def occupancy_rate(bookings: DataFrame, days_per_month: int = DAYS_PER_MONTH) -> DataFrame:
    """Bookings per check-in month (all years and statuses) as ``n / 30 * 100``.

    Not a true occupancy: it ignores nights, inventory and month length, and it
    may exceed 100.
    """
    return occupancy_of_months(checkin_months(bookings), days_per_month)


def checkin_months(bookings: DataFrame) -> DataFrame:
    """``(month, n)``: bookings by month of check-in."""
    return bookings.groupBy(F.month("checkin_date").cast("int").alias("month")).agg(F.count("booking_id").alias("n"))


def occupancy_of_months(counts: DataFrame, days_per_month: int = DAYS_PER_MONTH) -> DataFrame:
    """``n / 30 * 100`` of each month, month ascending."""
    return (counts
            .select("month", (F.col("n") / F.lit(days_per_month) * F.lit(100)).cast("double")
                    .alias("occupancy_rate"))
            .orderBy(F.col("month").asc_nulls_first()))


def popular_cities(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Bookings per listing city and ISO week of booking, most booked first.

    A booking matching k attribute rows counts k times; unmatched bookings drop out.
    """
    return cities_of_listings(listing_weeks(bookings), attributes)


def listing_weeks(bookings: DataFrame) -> DataFrame:
    """``(apartment_id, week, n)``: bookings per listing and ISO week."""
    return bookings.groupBy("apartment_id", iso_week("booking_date").alias("week")).agg(F.count("booking_id").alias("n"))


def cities_of_listings(per_listing: DataFrame, attributes: DataFrame) -> DataFrame:
    """Bookings per listing and week summed by the city of every attribute row, most booked first."""
    cities = attributes.select(F.col("id").alias("apartment_id"), "cityname")
    return (per_listing.join(cities, "apartment_id", "inner")
            .groupBy("cityname", "week")
            .agg(F.sum("n").try_cast("int").alias("booking_count"))
            .orderBy(F.col("booking_count").desc()))


def top_listings(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Confirmed revenue per listing and ISO week, highest first.

    The sum is exact; a total that does not fit decimal(10,2) becomes NULL.
    """
    return ranked_revenue(revenue_by_listing_week(bookings, status))


def ranked_revenue(revenue: DataFrame) -> DataFrame:
    """Revenue per listing and week in its warehouse type, highest first."""
    return (revenue
            .select("apartment_id", "week",
                    F.col("revenue").try_cast("decimal(10,2)").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def revenue_by_listing_week(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Exact decimal(20,2) revenue of confirmed rows per listing and ISO week."""
    return (filter_confirmed(bookings, status=status)
            .groupBy("apartment_id", iso_week("booking_date").alias("week"))
            .agg(F.sum("total_price").alias("revenue")))


def bookings_per_user(bookings: DataFrame) -> DataFrame:
    """Bookings per user and ISO week of booking, all statuses, user ascending."""
    return (bookings.groupBy("user_id", iso_week("booking_date").alias("week"))
            .agg(F.count("booking_id").try_cast("int").alias("total_bookings"))
            .orderBy(F.col("user_id").asc_nulls_first()))


def avg_booking_duration(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Mean stay ``|checkout - checkin|`` in days of confirmed bookings per ISO
    week of booking, rounded half up to 2 places, week ascending."""
    return mean_per_week(stay_lengths(bookings, status), "avg_booking_duration").orderBy(F.col("week").asc_nulls_first())


def stay_lengths(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """``(week, s, n)``: sum and number of the stays of confirmed bookings by ISO week of booking."""
    stay = F.abs(F.datediff("checkout_date", "checkin_date"))
    return (filter_confirmed(bookings, status=status)
            .groupBy(iso_week("booking_date").alias("week"))
            .agg(F.sum(stay).alias("s"), F.count(stay).alias("n")))


def qualifying_repeat_days(bookings: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Distinct (user_id, booking_date) pairs that count as a repeat booking.

    A user's date d qualifies when the user has another row on d, or when the
    user's next later booking date is at most ``window_days`` after d.
    """
    known = F.col("booking_date").isNotNull() & F.col("user_id").isNotNull()
    return repeat_days(user_days(bookings.filter(known)), window_days)


def user_days(bookings: DataFrame) -> DataFrame:
    """``(user_id, booking_date, rows_that_day)``."""
    return bookings.groupBy("user_id", "booking_date").agg(F.count(F.lit(1)).alias("rows_that_day"))


def repeat_days(days: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """``qualifying_repeat_days`` from the output of ``user_days`` without null users and dates."""
    nxt = with_neighbor(days, ["user_id"], ["booking_date"], "booking_date",
                        month_bucket("booking_date"), "next_date", "next")
    return nxt.filter((F.col("rows_that_day") >= 2)
                      | (F.datediff("next_date", "booking_date") <= window_days)
                      ).select("user_id", "booking_date")


def repeat_customers(bookings: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Distinct users per ISO week whose next booking comes 0 to 30 days after a
    booking made that week; weeks with none are absent."""
    return repeat_users_per_week(qualifying_repeat_days(bookings, window_days)
                                 .select("user_id", iso_week("booking_date").alias("week")))


def repeat_users_per_week(weeks: DataFrame) -> DataFrame:
    """Distinct users per week from rows of both, week ascending."""
    return (weeks.groupBy("week")
            .agg(F.count_distinct("user_id").try_cast("int").alias("repeat_customers"))
            .orderBy(F.col("week").asc_nulls_first()))


def compute_kpis(curated: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven KPI tables from the curated layer, keyed by table name."""
    b = curated["bookings"]
    return {
        "average_listing_price": average_listing_price(curated["apartments"]),
        "occupancy_rate": occupancy_rate(b),
        "popular_cities": popular_cities(b, curated["apartment_attributes"]),
        "top_listings": top_listings(b),
        "bookings_per_user": bookings_per_user(b),
        "avg_booking_duration": avg_booking_duration(b),
        "repeat_customers": repeat_customers(b),
    }


# Equivalent SQL (DuckDB dialect) for each KPI over views named after the source
# tables; the curated CTEs restate the curated layer.  Half-up means are computed
# in integer hundredths so that no floating-point mean is involved.


def _half_up_cents(sum_cents: str, n: str) -> str:
    return (f"CAST(sign({sum_cents}) * ((2 * abs({sum_cents}) + {n}) // (2 * {n})) / 100.0 "
            f"AS DECIMAL(10,2))")


AVERAGE_LISTING_PRICE_SQL = f"""
WITH ca AS ({_CA})
SELECT CAST(weekofyear(listing_created_on) AS INTEGER) AS week,
       {_half_up_cents('CAST(sum(price * 100) AS HUGEINT)', 'count(price)')} AS average_listing_price
FROM ca WHERE lower(trim(is_active)) IN ('true', 't', 'yes', 'y', '1')
GROUP BY 1
"""

OCCUPANCY_RATE_SQL = f"""
WITH cb AS ({_CB})
SELECT CAST(month(checkin_date) AS INTEGER) AS month,
       CAST(count(booking_id) AS DOUBLE) / 30 * 100 AS occupancy_rate
FROM cb GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

POPULAR_CITIES_SQL = f"""
WITH cb AS ({_CB}), cat AS ({_CAT})
SELECT cat.cityname, CAST(weekofyear(cb.booking_date) AS INTEGER) AS week,
       CAST(count(*) AS INTEGER) AS booking_count
FROM cb JOIN cat ON cb.apartment_id = cat.id
GROUP BY 1, 2 ORDER BY 3 DESC
"""

TOP_LISTINGS_SQL = f"""
WITH cb AS ({_CB})
SELECT apartment_id, CAST(weekofyear(booking_date) AS INTEGER) AS week,
       TRY_CAST(sum(total_price) AS DECIMAL(10,2)) AS total_revenue
FROM cb WHERE booking_status = 'confirmed'
GROUP BY 1, 2 ORDER BY 3 DESC NULLS LAST
"""

BOOKINGS_PER_USER_SQL = f"""
WITH cb AS ({_CB})
SELECT user_id, CAST(weekofyear(booking_date) AS INTEGER) AS week,
       CAST(count(*) AS INTEGER) AS total_bookings
FROM cb GROUP BY 1, 2 ORDER BY 1
"""

AVG_BOOKING_DURATION_SQL = f"""
WITH cb AS ({_CB})
SELECT CAST(weekofyear(booking_date) AS INTEGER) AS week,
       {_half_up_cents('CAST(sum(abs(checkout_date - checkin_date)) * 100 AS HUGEINT)',
                       'count(checkout_date - checkin_date)')} AS avg_booking_duration
FROM cb WHERE booking_status = 'confirmed'
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

REPEAT_CUSTOMERS_SQL = f"""
WITH cb AS ({_CB}),
days AS (SELECT user_id, booking_date, count(*) AS n FROM cb
         WHERE booking_date IS NOT NULL GROUP BY 1, 2),
nx AS (SELECT *, lead(booking_date) OVER (PARTITION BY user_id ORDER BY booking_date) AS nd
       FROM days)
SELECT CAST(weekofyear(booking_date) AS INTEGER) AS week,
       CAST(count(DISTINCT user_id) AS INTEGER) AS repeat_customers
FROM nx WHERE n >= 2 OR nd - booking_date <= 30
GROUP BY 1 ORDER BY 1
"""
