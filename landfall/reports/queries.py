"""Report entry points that run against the tables in a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.enrichment.lookups import Lookups
from landfall.enrichment.temperatures import (
    compute_home_temperatures,
    build_residence_lookup,
)
from landfall.functions.arrivals import get_season_bounds
from landfall.plans.full_load import build_from_tables
from landfall.reports import (
    admissions,
    crosstabs,
    exploration,
    flows,
    home_climate,
    ports,
    restatements,
    states,
    stays,
    travellers,
)
from landfall.schemas import STUDENT, TOURIST, TRAVEL_YEAR
from landfall.sources.tables import read_table, read_tables
from landfall.storage.workspace import materialize, new_temp_location


def analytic_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows of the stored analytic table and register it as immigration_table."""
    _build_and_open(spark, data_dir)
    return exploration.preview(spark)


def april_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five foreign countries by April arrivals, with their temperatures."""
    _build_and_open(spark, data_dir)
    april_bounds = date(TRAVEL_YEAR, 4, 1), date(TRAVEL_YEAR, 4, 30)
    return exploration.countries_with_temperature(spark, *april_bounds)


def top_states_foreign_born(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most visited states, with their average foreign-born population."""
    _build_and_open(spark, data_dir)
    return exploration.states_with_foreign_born(spark)


def winter_tourist_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five foreign countries by winter tourist arrivals."""
    _build_and_open(spark, data_dir)
    return exploration.countries_by_visa(
        spark, TOURIST, *get_season_bounds("winter", TRAVEL_YEAR)
    )


def summer_student_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five foreign countries by summer student arrivals."""
    _build_and_open(spark, data_dir)
    return exploration.countries_by_visa(
        spark, STUDENT, *get_season_bounds("summer", TRAVEL_YEAR)
    )


def country_season_visa_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign arrivals by country, season and visa class, with all subtotals."""
    lookups = Lookups.from_tables(spark, data_dir)
    return crosstabs.country_season_visa_cube(_arrivals(spark, data_dir), lookups)


def state_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analytic table rows per state, pivoted by month."""
    lookups = Lookups.from_tables(spark, data_dir)
    return crosstabs.state_month_pivot(_arrivals(spark, data_dir), lookups)


def port_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts per port, with 7-day mean, weekly change and running total."""
    return ports.daily_trend(_arrivals(spark, data_dir))


def port_day_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each port's daily arrivals relative to the preceding four weeks."""
    return ports.detect_daily_spikes(_arrivals(spark, data_dir))


def port_airline_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's leading airline and airline concentration index."""
    return ports.airline_concentration(_arrivals(spark, data_dir))


def top_countries_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five countries of residence, with their shares of arrivals."""
    return flows.top_countries_per_state(_arrivals(spark, data_dir))


def port_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per port and destination state, with each flow's shares and lift."""
    return flows.port_state_flows(_arrivals(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (country of residence, port, state) routes with at least 0.2% of arrivals."""
    return flows.find_frequent_routes(_arrivals(spark, data_dir))


def state_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by how strongly they attract visitors who entered through other states."""
    return flows.state_flow_rank(*read_tables(spark, data_dir, "arrivals", "airports"))


def state_weighted_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted state metrics and arrivals per thousand residents."""
    return states.weighted_demographics(
        *read_tables(spark, data_dir, "demographics", "arrivals")
    )


def state_demand_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate business, tourist and student arrivals with state demographics."""
    return states.demand_correlations(
        *read_tables(spark, data_dir, "arrivals", "demographics")
    )


def home_climate_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate tourist demand with home temperature for each country of residence."""
    code_labels, temperatures = read_tables(
        spark, data_dir, "code_labels", "temperatures"
    )
    home_temperatures = compute_home_temperatures(
        build_residence_lookup(code_labels), temperatures
    )
    return home_climate.correlate_climate_and_demand(
        _arrivals(spark, data_dir), home_temperatures
    )


def stay_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stay lengths by country of residence and visa class."""
    return stays.stay_summary(_arrivals(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 stay lengths per state."""
    return stays.stay_quantiles(_arrivals(spark, data_dir))


def visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors present in each state at the end of every day of the year."""
    return stays.visitors_present(_arrivals(spark, data_dir))


def overstay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overstay rates and missing departure counts by citizenship and visa class."""
    return stays.overstay_rates(_arrivals(spark, data_dir))


def implied_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays whose unrecorded departure is implied by the traveller's next arrival."""
    return stays.implied_departures(_arrivals(spark, data_dir))


def restated_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and open stays per month and state, as reported at year end and as of now."""
    tables = read_tables(spark, data_dir, "arrivals", "amendments")
    return restatements.restated_counts(
        *tables, datetime(TRAVEL_YEAR + 1, 1, 1, tzinfo=UTC)
    )


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and gender distribution of each visa class."""
    return travellers.age_gender_profile(_arrivals(spark, data_dir))


def return_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning travellers by monthly cohort and months since their first visit."""
    return travellers.return_cohorts(_arrivals(spark, data_dir))


def link_repeat_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records to travellers through shared admission and traveller numbers."""
    return travellers.link_travellers(_arrivals(spark, data_dir))


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per port and monthly file, then estimate distinct admissions."""
    sketches = admissions.build_admission_sketches(_arrivals(spark, data_dir))
    return admissions.estimate_distinct_admissions(
        materialize(sketches, "admission-sketches")
    )


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrivals")


def _build_and_open(spark: SparkSession, data_dir: str) -> None:
    location = new_temp_location(spark, "analytic")
    build_from_tables(spark, data_dir, location)
    exploration.open_analytic_table(spark, location)
