"""Published CSV headers of the surveillance tables and their column names here.

Pass one of these mappings to ``scan_csv(..., headers=...)`` to read a CSV
export in its published layout under the declared schema. Headers contain
spaces, slashes, a dot and a comma, so they are renamed at the scan.
"""

from __future__ import annotations

# Published headers of the per-place snapshot, in file order, with our names.
COUNTRY_LATEST_HEADERS = {
    "Country/Region": "entity",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Active": "active",
    "New cases": "new_cases",
    "New deaths": "new_deaths",
    "New recovered": "new_recovered",
    "Deaths / 100 Cases": "deaths_per_100_cases",
    "Recovered / 100 Cases": "recovered_per_100_cases",
    "Deaths / 100 Recovered": "deaths_per_100_recovered",
    "Confirmed last week": "confirmed_last_week",
    "1 week change": "week_change",
    "1 week % increase": "week_pct_increase",
    "WHO Region": "region",
}

# Published headers of the world series, in file order, with our names.
WORLD_DAILY_HEADERS = {
    "Date": "date",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Active": "active",
    "New cases": "new_cases",
    "New deaths": "new_deaths",
    "New recovered": "new_recovered",
    "Deaths / 100 Cases": "deaths_per_100_cases",
    "Recovered / 100 Cases": "recovered_per_100_cases",
    "Deaths / 100 Recovered": "deaths_per_100_recovered",
    "No. of countries": "entity_count",
}

# Published headers of the second source, in file order, with our names.
COUNTRY_CENSUS_HEADERS = {
    "Country/Region": "entity",
    "Continent": "continent",
    "Population": "population",
    "TotalCases": "total_cases",
    "NewCases": "new_cases",
    "TotalDeaths": "total_deaths",
    "NewDeaths": "new_deaths",
    "TotalRecovered": "total_recovered",
    "NewRecovered": "new_recovered",
    "ActiveCases": "active",
    "Serious,Critical": "serious_critical",
    "Tot Cases/1M pop": "cases_per_million",
    "Deaths/1M pop": "deaths_per_million",
    "TotalTests": "total_tests",
    "Tests/1M pop": "tests_per_million",
    "WHO Region": "region",
}

# Published headers of the daily panel, with our names.
COUNTRY_DAILY_HEADERS = {
    "Date": "date",
    "Country/Region": "entity",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Active": "active",
    "New cases": "new_cases",
    "New deaths": "new_deaths",
    "New recovered": "new_recovered",
    "WHO Region": "region",
}

# Published headers of the province feed, with our names.
PROVINCE_DAILY_HEADERS = {
    "Province/State": "province",
    "Country/Region": "entity",
    "Lat": "lat",
    "Long": "lon",
    "Date": "date",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Active": "active",
    "WHO Region": "region",
}

# Published headers of the county feed, with our names.
COUNTY_DAILY_HEADERS = {
    "UID": "uid",
    "iso2": "iso2",
    "iso3": "iso3",
    "code3": "code3",
    "FIPS": "fips",
    "Admin2": "admin2",
    "Province_State": "state",
    "Country_Region": "country",
    "Lat": "lat",
    "Long_": "lon",
    "Combined_Key": "combined_key",
    "Date": "date",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
}

# Declared columns that the published files may lack.
OPTIONAL_COLUMNS = {"province_daily": ("last_update",)}

CSV_HEADERS = {
    "province_daily": PROVINCE_DAILY_HEADERS,
    "county_daily": COUNTY_DAILY_HEADERS,
    "country_latest": COUNTRY_LATEST_HEADERS,
    "world_daily": WORLD_DAILY_HEADERS,
    "country_census": COUNTRY_CENSUS_HEADERS,
    "country_daily": COUNTRY_DAILY_HEADERS,
}
