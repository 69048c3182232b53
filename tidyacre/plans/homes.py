"""Shared helpers for the property jobs: county codes, unit conversions, features and sales joins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tidyacre.functions.arithmetic import exceeds
from tidyacre.functions.binning import Bins
from tidyacre.functions.encoding import recode
from tidyacre.operators.joins import join_many_to_one
from tidyacre.operators.summaries import summarise
from tidyacre.sources.catalog import SALES

# The last day of the analysis period.
SALE_CUTOFF_DATE = date(2017, 12, 31)

# FIPS codes of Los Angeles, Orange and Ventura counties.
COUNTIES = {6037.0: "LA", 6059.0: "OC", 6111.0: "VC"}

# Coordinates and census tracts are stored multiplied by this factor.
COORDINATE_SCALE = 1_000_000

LAST_WAR_YEAR = 1945

# Year built, binned by decade. The first bin also includes the few homes from 1879 to 1899.
DECADE_BINS = Bins(
    edges=[
        1878,
        1909,
        1919,
        1929,
        1939,
        1949,
        1959,
        1969,
        1979,
        1989,
        1999,
        2009,
        2019,
    ],
    labels=[1900, 1910, 1920, 1930, 1940, 1950, 1960, 1970, 1980, 1990, 2000, 2010],
)

# Source column names of the six features used in the log error analysis.
HOME_FEATURES = (
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "bedroomcnt",
    "bathroomcnt",
    "latitude",
    "longitude",
)


def county(fips_column: str = "fips") -> Column:
    """Map FIPS codes to a `county` column of `LA`, `OC` or `VC`; other codes map to null."""
    return recode(fips_column, COUNTIES).alias("county")


def with_readable_values(renamed_df: DataFrame) -> DataFrame:
    """Decode counties, coordinates and census tracts; add a bed/bath total and a post-war flag."""
    is_post_war = exceeds("year_built", LAST_WAR_YEAR)
    return renamed_df.withColumns(
        {
            "county": county("county"),
            **{
                c: col(c) / COORDINATE_SCALE
                for c in ("latitude", "longitude", "census_tract")
            },
            "bed_and_bath": col("bedrooms") + col("bathrooms"),
            "pw_build": is_post_war,
            "pw_build_encoded": is_post_war.cast("long"),
        }
    )


def join_sales(spark: SparkSession, source: str, parcels_df: DataFrame) -> DataFrame:
    """Join sales to the given parcels on `parcelid`, returning one row per matching sale."""
    return join_many_to_one(
        SALES.read(spark, source), [parcels_df], ["parcelid"], "row_key"
    )


def join_error_summaries(
    spark: SparkSession, source: str, parcels_df: DataFrame
) -> DataFrame:
    """Aggregate `logerror` per sold parcel and join the result to the given parcels.

    Use this instead of `join_sales` when only counts, means and variances are needed:
    pre-aggregating leaves one row per parcel on both sides of the join.
    """
    errors_df = SALES.read(spark, source, ["parcelid", "logerror"])
    return summarise(errors_df, ["parcelid"], "logerror").join(parcels_df, "parcelid")
