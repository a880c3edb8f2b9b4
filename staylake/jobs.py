"""Report entry points.

Every function here takes a SparkSession and the folder holding the source
tables (one Parquet dataset per table, named after it) and returns the report
as a lazy DataFrame.  The layers and the seven KPIs are written to the lasting
warehouse (``staylake.session.warehouse_root``), where a rerun replaces them; other
jobs that write tables use a fresh workspace folder (``staylake.session.workspace``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import cleaning, normalize, profiling, quality, sketches, versions
from staylake.plans import forecast, incremental, kpis, layers, metrics, model, model_review, recommendations, reviews
from staylake.schemas import DATE_COLUMNS, SOURCE_TABLES
from staylake.session import checkpoint_root, warehouse_root, workspace
from staylake.sources.csv import export_csv, has_line_breaks, read_csv_inferred, read_csv_text
from staylake.sources.store import TableStore
from staylake.sources.tables import read_table, read_tables


def _curated(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return cleaning.curate_table(read_table(spark, source_dir, name), name)


# --- curated and raw forms --------------------------------------------------

def curated_apartments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings de-duplicated, incomplete rows dropped, price and dates typed."""
    return _curated(spark, source_dir, "apartments")


def curated_apartment_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributes de-duplicated, pets_allowed defaulted, incomplete rows dropped, typed."""
    return _curated(spark, source_dir, "apartment_attributes")


def curated_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings de-duplicated, incomplete rows dropped, dates typed."""
    return _curated(spark, source_dir, "bookings")


def curated_user_viewing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing events de-duplicated, incomplete rows dropped, view time as a date."""
    return _curated(spark, source_dir, "user_viewing")


def raw_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bookings row with ids, dates and price typed."""
    return cleaning.raw_table(read_table(spark, source_dir, "bookings"), "bookings")


def raw_apartment_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attribute row with sizes, fee and coordinates typed."""
    return cleaning.raw_table(read_table(spark, source_dir, "apartment_attributes"),
                              "apartment_attributes")


# --- cleaning steps ---------------------------------------------------------

def drop_duplicate_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings rows equal in every column kept once."""
    return cleaning.drop_duplicates(read_table(spark, source_dir, "bookings"))


def fill_pets_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributes with a missing pets_allowed set to 'False'."""
    return cleaning.fill_defaults(read_table(spark, source_dir, "apartment_attributes"),
                                  {"pets_allowed": "False"})


def drop_incomplete_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings rows without a NULL in any column."""
    return cleaning.drop_incomplete(read_table(spark, source_dir, "bookings"))


def incomplete_booking_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings rows with a NULL in at least one column, for review."""
    return cleaning.incomplete_rows(read_table(spark, source_dir, "bookings"))


def active_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose is_active flag reads as true."""
    return cleaning.filter_active(read_table(spark, source_dir, "apartments"))


def confirmed_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings whose status is exactly 'confirmed'."""
    return cleaning.filter_confirmed(read_table(spark, source_dir, "bookings"))


# --- the seven KPIs ---------------------------------------------------------

def _published(spark: SparkSession, name: str, report: DataFrame, *order: Column) -> DataFrame:
    """Write a KPI to the presentation layer, in place of its last version, and read it in order."""
    store = layers.Warehouse.at(spark, warehouse_root(spark)).presentation
    store.write(name, report)
    return store.read(name).orderBy(*order) if order else store.read(name)


def average_listing_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price of active curated listings per ISO week of creation, half up to cents."""
    return _published(spark, "average_listing_price", kpis.average_listing_price(curated_apartments(spark, source_dir)))


def occupancy_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated bookings per check-in month as n / 30 * 100, month ascending."""
    return _published(spark, "occupancy_rate", kpis.occupancy_rate(curated_bookings(spark, source_dir)),
                      F.asc_nulls_first("month"))


def popular_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated bookings per listing city and ISO week of booking, most booked first."""
    report = kpis.popular_cities(curated_bookings(spark, source_dir), curated_apartment_attributes(spark, source_dir))
    return _published(spark, "popular_cities", report, F.desc("booking_count"))


def top_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed curated revenue per listing and ISO week, highest first, NULL on overflow."""
    return _published(spark, "top_listings", kpis.top_listings(curated_bookings(spark, source_dir)),
                      F.desc_nulls_last("total_revenue"))


def bookings_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated bookings per user and ISO week of booking, user ascending."""
    return _published(spark, "bookings_per_user", kpis.bookings_per_user(curated_bookings(spark, source_dir)),
                      F.asc_nulls_first("user_id"))


def avg_booking_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute stay length of confirmed curated bookings per ISO week of booking."""
    return _published(spark, "avg_booking_duration", kpis.avg_booking_duration(curated_bookings(spark, source_dir)),
                      F.asc_nulls_first("week"))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per ISO week whose next booking comes within 30 days."""
    return _published(spark, "repeat_customers", kpis.repeat_customers(curated_bookings(spark, source_dir)),
                      F.asc_nulls_first("week"))


# --- date normalization -----------------------------------------------------

def normalize_apartment_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing creation dates: strict d/M/yyyy text rewritten as ISO text, else NULL."""
    return normalize.normalize_dates(read_table(spark, source_dir, "apartments"),
                                     DATE_COLUMNS["apartments"], strict=True)


def normalize_booking_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking, check-in and check-out dates: lenient day-first text rewritten as ISO text."""
    return normalize.normalize_dates(read_table(spark, source_dir, "bookings"),
                                     DATE_COLUMNS["bookings"])


def export_cleaned_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings with repaired dates, exported as one CSV file and read back as text."""
    path = f"{workspace(spark, 'export')}/bookings.csv"
    bookings = normalize_booking_dates(spark, source_dir)
    export_csv(bookings, path)
    return read_csv_text(spark, path, has_line_breaks(bookings))


def normalize_viewing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """View times: lenient day-first text rewritten as ISO dates."""
    return normalize.normalize_dates(read_table(spark, source_dir, "user_viewing"),
                                     DATE_COLUMNS["user_viewing"])


def unparsed_date_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and date column: values missing after normalization, and the row count."""
    return normalize.unparsed_counts({
        "apartments": (normalize_apartment_dates(spark, source_dir), DATE_COLUMNS["apartments"]),
        "bookings": (normalize_booking_dates(spark, source_dir), DATE_COLUMNS["bookings"]),
        "user_viewing": (normalize_viewing_dates(spark, source_dir), DATE_COLUMNS["user_viewing"]),
    })


# --- versions ---------------------------------------------------------------

def listing_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each listing: latest modification time, then highest price."""
    return versions.latest_version(read_table(spark, source_dir, "apartments"), "id",
                                   ["last_modified_timestamp", "price"])


def booking_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each booking: latest update time, then greatest status text."""
    return versions.latest_version(read_table(spark, source_dir, "bookings"), "booking_id",
                                   ["updated_at", "booking_status"])


def booking_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a booking's status changes from one value to another between versions."""
    return versions.status_transitions(read_table(spark, source_dir, "bookings"))


# --- quality ----------------------------------------------------------------

def orphan_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings pointing to a listing id absent from the listings table."""
    return quality.orphan_bookings(read_table(spark, source_dir, "bookings"),
                                   read_table(spark, source_dir, "apartments"))


def reversed_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings whose check-out date lies before the check-in date."""
    return quality.reversed_stays(read_table(spark, source_dir, "bookings"))


def attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing ids whose attribute rows disagree, with the differing columns."""
    return quality.attribute_conflicts(read_table(spark, source_dir, "apartment_attributes"))


def bookings_with_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking paired with the city of every attribute row of its listing."""
    return quality.bookings_with_city(read_table(spark, source_dir, "bookings"),
                                      read_table(spark, source_dir, "apartment_attributes"))


# --- booking metrics --------------------------------------------------------

def next_booking_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per curated booking: the same user's next booking date and the gap in days."""
    return metrics.next_booking_gap(curated_bookings(spark, source_dir))


def total_bookings_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time curated bookings per user with first and last booking dates."""
    return metrics.total_bookings_per_user(curated_bookings(spark, source_dir))


def weekly_bookings_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, confirmed bookings and confirmed revenue per ISO year and week."""
    return metrics.weekly_bookings_by_year(curated_bookings(spark, source_dir))


def repeat_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ISO week: booking users, those rebooking within 30 days, and the share."""
    return metrics.repeat_customer_share(curated_bookings(spark, source_dir))


def user_rebooking_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: dated bookings, longest 30-day rebooking chain and number of chains."""
    return metrics.user_rebooking_streaks(curated_bookings(spark, source_dir))


def double_booked_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing nights covered by two or more confirmed stays."""
    return metrics.double_booked_nights(curated_bookings(spark, source_dir))


def listing_monthly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct booked nights and occupancy share per listing and calendar month."""
    return metrics.listing_monthly_occupancy(curated_bookings(spark, source_dir))


def city_monthly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked nights over nights on offer per listing city and calendar month."""
    return reviews.city_monthly_occupancy(curated_bookings(spark, source_dir),
                                          read_table(spark, source_dir, "apartment_attributes"),
                                          read_table(spark, source_dir, "listing_periods"))


def booking_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users of each first-booking month book again in later months."""
    return reviews.cohort_retention(curated_bookings(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What cleaning drops of confirmed revenue, and what the revenue KPI counts more than once."""
    return reviews.revenue_reconciliation(read_table(spark, source_dir, "bookings"))


def call_to_action_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed bookings and revenue by the call to action of the last view before booking."""
    return reviews.call_to_action_attribution(curated_bookings(spark, source_dir),
                                              read_table(spark, source_dir, "user_viewing"))


def city_weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed bookings and exact revenue per listing city, ISO year and week."""
    return metrics.city_weekly_revenue(curated_bookings(spark, source_dir),
                                       curated_apartment_attributes(spark, source_dir))


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last five bookings rows by booking key."""
    return metrics.table_preview(read_table(spark, source_dir, "bookings"))


# --- listing metrics --------------------------------------------------------

def city_listing_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, min, exact median and max price of current active listings per city."""
    return metrics.city_listing_price_stats(read_table(spark, source_dir, "apartments"),
                                            read_table(spark, source_dir, "apartment_attributes"))


def approx_listing_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quartiles of current active listings per city."""
    return metrics.approx_listing_price_quantiles(read_table(spark, source_dir, "apartments"),
                                                  read_table(spark, source_dir, "apartment_attributes"))


# --- viewing metrics --------------------------------------------------------

def listing_views_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct views, viewers and wishlisting views per listing and ISO week."""
    return metrics.listing_views_weekly(read_table(spark, source_dir, "user_viewing"))


def wishlist_rate_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of distinct views that wishlist the listing, per city."""
    return metrics.wishlist_rate_by_city(read_table(spark, source_dir, "user_viewing"),
                                         read_table(spark, source_dir, "apartment_attributes"))


def view_to_booking_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per viewed listing: viewers, those who booked it on or after a view, and the share."""
    return metrics.view_to_booking_conversion(read_table(spark, source_dir, "user_viewing"),
                                              read_table(spark, source_dir, "bookings"))


def listing_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, viewers, wishlists, bookings and confirmed bookings per listing and ISO week."""
    return metrics.listing_conversion_funnel(read_table(spark, source_dir, "user_viewing"),
                                             curated_bookings(spark, source_dir))


def user_engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: views, listings viewed, wishlists, bookings and confirmed bookings."""
    return metrics.user_engagement_summary(read_table(spark, source_dir, "user_viewing"),
                                           read_table(spark, source_dir, "bookings"))


def late_view_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct views that arrived more than an hour after they happened, with the delay."""
    return metrics.late_view_events(read_table(spark, source_dir, "user_viewing"))


def user_viewing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browsing sessions per user, split after 30 minutes without a view."""
    return metrics.user_viewing_sessions(read_table(spark, source_dir, "user_viewing"))


def approx_distinct_viewers_per_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct viewers and exact view rows per listing."""
    return sketches.approx_distinct_viewers_per_listing(read_table(spark, source_dir, "user_viewing"))


def approx_weekly_distinct_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct viewers and exact view rows per ISO year and week."""
    return sketches.approx_weekly_distinct_viewers(read_table(spark, source_dir, "user_viewing"))


def approx_top_viewed_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most viewed listings with their view counts."""
    return sketches.top_viewed_listings(read_table(spark, source_dir, "user_viewing"))


def key_concentration_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of views and bookings held by the 100 busiest listings and users each."""
    return metrics.key_concentration(read_tables(spark, source_dir, ("user_viewing", "bookings")),
                                     ("apartment_id", "user_id"))


# --- profiles ---------------------------------------------------------------

def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, type and present-value count of every source column."""
    return profiling.column_profile(_sources(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per source column."""
    return profiling.null_counts(_sources(spark, source_dir))


def columns_with_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source columns with at least one missing value."""
    return profiling.columns_with_nulls(_sources(spark, source_dir))


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of numeric columns."""
    return profiling.numeric_profile(_sources(spark, source_dir))


def categorical_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of text columns."""
    return profiling.categorical_profile(_sources(spark, source_dir))


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One exploration report row per source column combining all profiles."""
    return profiling.profile_table(_sources(spark, source_dir))


# --- layered jobs -------------------------------------------------------------

def _stage_frame(spark: SparkSession, results) -> DataFrame:
    return layers.stage_report(spark, results)


def _landed(spark: SparkSession, source_dir: str,
            tables: tuple[str, ...] = SOURCE_TABLES) -> tuple[layers.Warehouse, list]:
    wh = layers.Warehouse.at(spark, warehouse_root(spark))
    return wh, layers.extract_source_tables(read_tables(spark, source_dir, tables), wh.landing)


def extract_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the four source tables to landing CSV; rows and status per table."""
    _, results = _landed(spark, source_dir)
    return spark.createDataFrame([(r.table_name, r.rows_read, r.status) for r in results],
                                 "table_name string, row_count bigint, status string")


def extract_in_even_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the source tables in slices of nearly equal row count; keys and rows of each slice."""
    landing = TableStore(spark, workspace(spark, "slices"))
    return layers.extract_in_slices({name: read_table(spark, source_dir, name) for name in layers.SLICE_KEYS}, landing)


def build_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the source tables, then type them into the raw layer; rows read and written."""
    wh, _ = _landed(spark, source_dir)
    return _stage_frame(spark, layers.build_raw_layer(wh.landing, wh.raw))


def build_curated_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the source tables, then clean and type them into the curated layer."""
    wh, _ = _landed(spark, source_dir)
    return _stage_frame(spark, layers.build_curated_layer(wh.landing, wh.curated))


def build_presentation_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and curate the source tables, then publish the seven KPI tables; rows per KPI."""
    wh, _ = _landed(spark, source_dir)
    layers.build_curated_layer(wh.landing, wh.curated)
    results = layers.build_presentation_layer(wh.curated, wh.presentation)
    return spark.createDataFrame([(r.table_name, r.rows_written) for r in results],
                                 "table_name string, row_count bigint")


def run_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four stages in order; rows written per layer and table."""
    wh = layers.Warehouse.at(spark, warehouse_root(spark))
    report = layers.run_all_layers(read_tables(spark, source_dir), wh)
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


def run_layers_with_repaired_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All layers built from date text repaired first; rows and null dates per table.

    The tables lie beside those of ``run_all_layers``, in ``repaired-dates``.
    """
    wh = layers.Warehouse.at(spark, f"{warehouse_root(spark)}/repaired-dates")
    layers.run_all_layers(layers.repair_source_dates(read_tables(spark, source_dir)), wh)
    return layers.null_date_report(wh)


def landing_bookings_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing CSV of bookings read back with every column as text."""
    wh, _ = _landed(spark, source_dir, ("bookings",))
    return wh.landing.read("bookings", reader=read_csv_text)


def typed_csv_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing CSV of bookings read back with column types guessed from the values."""
    wh, _ = _landed(spark, source_dir, ("bookings",))
    return wh.landing.read("bookings", reader=read_csv_inferred)


def booking_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every booking: valid rows and quarantined rows (with a reason) are
    written as two tables; the result is both read back, reason NULL when valid."""
    store = TableStore(spark, workspace(spark, "quarantine"))
    checked = quality.classify_bookings(read_table(spark, source_dir, "bookings"),
                                        read_table(spark, source_dir, "apartments")).checkpoint()
    store.write_group({
        "bookings": checked.filter(F.col("reason").isNull()).drop("reason"),
        "bookings_quarantine": checked.filter(F.col("reason").isNotNull()),
    })
    valid = store.read("bookings").withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(store.read("bookings_quarantine"))


def listing_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of every listing version, stored so that later versions can be put in."""
    table = incremental.price_history_table(spark, workspace(spark, "price-history"))
    incremental.update_price_history(table, read_table(spark, source_dir, "apartments"))
    return table.read()


def booking_cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation probability of every booking from a model trained on earlier bookings."""
    feats = model.booking_features(read_table(spark, source_dir, "bookings"),
                                   model.recorded_views(read_table(spark, source_dir, "user_viewing")),
                                   read_table(spark, source_dir, "apartment_attributes"))
    return model.train_and_score(feats)


def cancellation_model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each month's cancellations were foreseen by a model of that day's knowledge."""
    return model_review.review_by_month(read_table(spark, source_dir, "bookings"), read_table(spark, source_dir, "user_viewing"),
                                        read_table(spark, source_dir, "apartment_attributes"))


def city_booking_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings each city may expect in the next twelve months, beside forecasts of the last twelve."""
    return forecast.forecast_city_bookings(read_table(spark, source_dir, "bookings"), read_table(spark, source_dir, "apartment_attributes"))


def _events_and_offers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    events = recommendations.listing_events(read_table(spark, source_dir, "user_viewing"), read_table(spark, source_dir, "bookings"))
    return events.checkpoint(), recommendations.listings_on_offer(read_table(spark, source_dir, "apartments")).checkpoint()


def listing_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten listings for each user to look at next, stored with the review that tells how well such lists foresee views."""
    events, offered = _events_and_offers(spark, source_dir)
    users = read_table(spark, source_dir, "user_viewing").where("user_id is not null").select("user_id").distinct()
    store = TableStore(spark, f"{warehouse_root(spark)}/recommendations")
    store.write_group({
        "recommendation_review": recommendations.review_recommendations(events, offered),
        "listing_recommendations": recommendations.recommend(events, users, recommendations.popular_listings(events, offered)),
    })
    return store.read("listing_recommendations")


def recommendation_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later views that recommendations from earlier events foresaw, beside those the most popular listings did."""
    return recommendations.review_recommendations(*_events_and_offers(spark, source_dir))
