"""Compare every report that can be expressed in SQL against its reference query in DuckDB."""

from functools import partial

import pytest

from landfall.climate import queries as climate
from landfall.climate import sql as climate_sql
from landfall.enrichment import queries as enrichment
from landfall.enrichment import sql as enrichment_sql
from landfall.plans import queries as plans
from landfall.plans import sql as plans_sql
from landfall.quality import queries as quality
from landfall.quality import sql as quality_sql
from landfall.reports import queries as reports
from landfall.reports import sql as reports_sql
from landfall.session import run_concurrently
from landfall.sources import queries as sources
from landfall.sources import sql as sources_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    plans.enriched_arrivals: enrichment_sql.ANALYTIC_ROWS,
    plans.daily_incremental_load: plans_sql.DAILY_LOAD_COUNTS,
    plans.merge_amendments: plans_sql.MERGED_RECORDS,
    plans.refresh_amended_months: plans_sql.AMENDED_ANALYTIC_ROWS,
    plans.arrival_version_history: plans_sql.VERSION_HISTORY,
    plans.reload_half_year: plans_sql.RELOADED_ANALYTIC_ROWS,
    plans.upsert_temperature_edition: plans_sql.MERGED_TEMPERATURES,
    plans.publish_analytic_table: plans_sql.PUBLISHED_COUNTS,
    sources.read_demographics_csv: sources_sql.TYPED_DEMOGRAPHIC_LINES,
    sources.read_airports_csv: sources_sql.TYPED_AIRPORT_LINES,
    sources.read_temperatures_csv: sources_sql.TYPED_TEMPERATURE_LINES,
    sources.infer_lookup_schemas: sources_sql.INFERRED_COLUMN_TYPES,
    enrichment.convert_day_numbers: enrichment_sql.CONVERTED_DAY_NUMBERS,
    enrichment.state_average_all_numeric: enrichment_sql.STATE_AVERAGES,
    enrichment.port_month_climate: enrichment_sql.PORT_MONTH_CLIMATE,
    enrichment.decode_arrival_codes: enrichment_sql.DECODED_ARRIVALS,
    enrichment.residence_country_temperature: enrichment_sql.HOME_TEMPERATURES,
    enrichment.enriched_without_fanout: enrichment_sql.ENRICHED_WITHOUT_FANOUT,
    enrichment.latest_known_temperature: enrichment_sql.LATEST_KNOWN_TEMPERATURES,
    quality.output_null_gate: quality_sql.ANALYTIC_NULL_REPORT,
    quality.table_check_template: quality_sql.ID_CHECKS,
    quality.source_null_report: quality_sql.MISSING_VALUES,
    quality.validate_arrivals: quality_sql.RECORD_FAULTS,
    quality.enrichment_rejects: quality_sql.REJECTED_ARRIVALS,
    quality.enrichment_reconciliation: quality_sql.PORT_RECONCILIATION,
    quality.lookup_edition_impact: quality_sql.EDITION_IMPACT,
    quality.unmatched_codes: quality_sql.UNMATCHED_CODES,
    quality.repair_arrival_codes: quality_sql.REPAIRED_ARRIVALS,
    quality.ambiguous_lookup_keys: quality_sql.AMBIGUOUS_KEYS,
    quality.airport_edition_changes: quality_sql.AIRPORT_CHANGES,
    quality.latest_record_per_trip: quality_sql.LATEST_TRIP_RECORDS,
    quality.filing_delay_report: quality_sql.FILING_DELAYS,
    quality.monthly_mix_drift: quality_sql.DISTRIBUTION_DRIFT,
    climate.nearest_station_per_airport: climate_sql.NEAREST_STATIONS,
    climate.temperature_anomalies: climate_sql.ANOMALIES,
    climate.fill_temperature_gaps: climate_sql.FILLED_SERIES,
    climate.station_warming_trend: climate_sql.WARMING_TRENDS,
    reports.april_top_countries: reports_sql.APRIL_TOP_COUNTRIES,
    reports.top_states_foreign_born: reports_sql.TOP_STATES,
    reports.winter_tourist_countries: reports_sql.WINTER_TOURIST_COUNTRIES,
    reports.summer_student_countries: reports_sql.SUMMER_STUDENT_COUNTRIES,
    reports.country_season_visa_cube: reports_sql.COUNTRY_SEASON_VISA_CUBE,
    reports.state_month_pivot: reports_sql.STATE_MONTH_PIVOT,
    reports.port_daily_trend: reports_sql.PORT_DAILY_TREND,
    reports.port_day_spikes: reports_sql.PORT_DAY_SPIKES,
    reports.port_airline_concentration: reports_sql.AIRLINE_CONCENTRATION,
    reports.top_countries_per_state: reports_sql.TOP_COUNTRIES_PER_STATE,
    reports.port_state_flows: reports_sql.PORT_STATE_FLOWS,
    reports.frequent_routes: reports_sql.FREQUENT_ROUTES,
    reports.state_weighted_demographics: reports_sql.WEIGHTED_DEMOGRAPHICS,
    reports.state_demand_correlations: reports_sql.DEMAND_CORRELATIONS,
    reports.home_climate_demand: reports_sql.CLIMATE_AND_DEMAND,
    reports.stay_length_summary: reports_sql.STAY_SUMMARY,
    reports.approx_stay_quantiles: reports_sql.STAY_QUANTILES,
    reports.visitors_present_daily: reports_sql.VISITORS_PRESENT,
    reports.overstay_rates: reports_sql.OVERSTAY_RATES,
    reports.implied_departures: reports_sql.IMPLIED_DEPARTURES,
    reports.restated_monthly_counts: reports_sql.RESTATED_COUNTS,
    reports.age_gender_profile: reports_sql.AGE_GENDER_PROFILE,
    reports.return_visit_cohorts: reports_sql.RETURN_COHORTS,
}

# Reports that use a different code path when a lookup is too large to broadcast or a key is skewed.
SIZE_DEPENDENT_QUERIES = [
    plans.enriched_arrivals,
    plans.merge_amendments,
    plans.refresh_amended_months,
    plans.arrival_version_history,
    plans.upsert_temperature_edition,
    enrichment.latest_known_temperature,
    quality.enrichment_rejects,
    quality.enrichment_reconciliation,
]


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, odd_dir, empty_dir):
    """Create one session per data directory to isolate temp views during concurrent runs."""
    return {
        data_dir: spark.newSession() for data_dir in (sample_dir, odd_dir, empty_dir)
    }


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, sessions, report
):
    def check_report(data_dir: str) -> None:
        assert_matches_sql(
            report(sessions[data_dir], data_dir), data_dir, REFERENCE_SQL[report]
        )

    run_concurrently(spark, [partial(check_report, data_dir) for data_dir in sessions])


@pytest.mark.parametrize("report", SIZE_DEPENDENT_QUERIES)
def test_report_matches_sql_without_broadcast_joins(
    spark, odd_dir, as_if_large, report
):
    assert_matches_sql(report(spark, odd_dir), odd_dir, REFERENCE_SQL[report])
