"""Feature engineering for modelling. All features are projections, with no shuffle or fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidyacre.functions.arithmetic import safe_divide
from tidyacre.functions.binning import Bins
from tidyacre.functions.encoding import indicators
from tidyacre.jobs import job
from tidyacre.operators.relational import select_columns
from tidyacre.plans.homes import SALE_CUTOFF_DATE
from tidyacre.sources.catalog import PROPERTIES

SQUARE_FEET_PER_ACRE = 43_560

# Indicator column names, keyed by county FIPS code or, for the city of Los Angeles, region code.
COUNTY_FLAGS = {6037: "la", 6059: "orange", 6111: "ventura"}
CITY_FLAGS = {12447: "cola"}

# Bin labels are evenly spaced in [0, 1) so they can be used directly as model inputs.
# Bin edges are in years, acres, square feet, and dollars per square foot.
TEN_BIN_LABELS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
FIFTEEN_BIN_LABELS = [
    0.0,
    0.066,
    0.133,
    0.2,
    0.266,
    0.333,
    0.4,
    0.466,
    0.533,
    0.6,
    0.666,
    0.733,
    0.8,
    0.866,
    0.933,
]
AGE_BINS = Bins(
    [0, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 140],
    FIFTEEN_BIN_LABELS,
)
ACRE_BINS = Bins([0, 0.1, 0.15, 0.25, 0.5, 1, 5, 10, 20, 50, 200], TEN_BIN_LABELS)
AREA_BINS = Bins(
    [0, 800, 1000, 1250, 1500, 2000, 2500, 3000, 4000, 7000, 12000], TEN_BIN_LABELS
)
STRUCTURE_PRICE_BINS = Bins(
    [0, 25, 50, 75, 100, 150, 200, 300, 500, 1000, 1500], TEN_BIN_LABELS
)
LAND_PRICE_BINS = Bins(
    [0, 1, 5, 20, 50, 100, 250, 500, 1000, 1500, 2000], TEN_BIN_LABELS
)

# Maps each binned feature to its input column and bins.
BINNED_FEATURES = {
    "age_bin": ("age", AGE_BINS),
    "acres_bin": ("acres", ACRE_BINS),
    "sqft_bin": ("calculatedfinishedsquarefeet", AREA_BINS),
    "structure_dollar_sqft_bin": ("structure_dollar_per_sqft", STRUCTURE_PRICE_BINS),
    "lot_dollar_sqft_bin": ("land_dollar_per_sqft", LAND_PRICE_BINS),
}

FEATURE_TYPES = {
    "la": "int",
    "orange": "int",
    "ventura": "int",
    "age": "double",
    "age_bin": "double",
    "tax_rate": "double",
    "acres": "double",
    "acres_bin": "double",
    "sqft_bin": "double",
    "structure_dollar_per_sqft": "double",
    "structure_dollar_sqft_bin": "double",
    "land_dollar_per_sqft": "double",
    "lot_dollar_sqft_bin": "double",
    "bath_bed_ratio": "double",
    "cola": "int",
}


def with_features(homes_df: DataFrame) -> DataFrame:
    """Add the `FEATURE_TYPES` columns. The input must use the tax roll's source column names."""
    features_df = homes_df.withColumns(
        {
            **indicators("fips", COUNTY_FLAGS),
            **indicators("regionidcity", CITY_FLAGS),
            "age": SALE_CUTOFF_DATE.year - col("yearbuilt"),
            "acres": col("lotsizesquarefeet") / SQUARE_FEET_PER_ACRE,
            "tax_rate": safe_divide("taxamount", "taxvaluedollarcnt") * 100,
            "structure_dollar_per_sqft": safe_divide(
                "structuretaxvaluedollarcnt", "calculatedfinishedsquarefeet"
            ),
            "land_dollar_per_sqft": safe_divide(
                "landtaxvaluedollarcnt", "lotsizesquarefeet"
            ),
            "bath_bed_ratio": safe_divide("bathroomcnt", "bedroomcnt"),
        }
    )
    binned_df = features_df.withColumns(
        {
            name: bins.label(input_column)
            for name, (input_column, bins) in BINNED_FEATURES.items()
        }
    )
    return select_columns(binned_df, [*homes_df.columns, *FEATURE_TYPES])


@job
def property_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive the twelve modelling features and three county indicators for every parcel.

    Nulls propagate, except into indicators. A ratio with a zero denominator is infinite and is not
    assigned a bin.
    """
    return select_columns(
        with_features(PROPERTIES.read(spark, source)), ["parcelid", *FEATURE_TYPES]
    )
