"""Column rename mappings used to prepare the extract for exploration and modelling."""

# Renames shared by exploration and modelling.
READABLE_NAMES = {
    "fips": "county",
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "area",
    "lotsizesquarefeet": "lot_size",
    "yearbuilt": "year_built",
    "structuretaxvaluedollarcnt": "tax_value",
    "taxamount": "tax_amount",
    "unitcnt": "unit_count",
    "roomcnt": "room_count",
    "assessmentyear": "assessment_year",
    "rawcensustractandblock": "census_tract",
    "regionidcity": "region_id_city",
    "regionidcounty": "region_id_county",
    "regionidzip": "zip_code",
    "max_transactiondate": "transaction_date",
    "propertylandusedesc": "property_desc",
}

EXPLORATION_NAMES = {
    **READABLE_NAMES,
    "parcelid": "parcel_id",
    "buildingqualitytypeid": "building_quality_id",
    "censustractandblock": "census_tract_block",
    "calculatedbathnbr": "calculated_bath_bed",
    "finishedsquarefeet12": "finished_liv_area",
    "fullbathcnt": "full_bath_cnt",
    "propertylandusetypeid": "prop_land_id",
    "logerror": "log_error",
    "heatingorsystemdesc": "heating_desc",
}

# Despite their names, `tax_value` and `total_tax` are the building and total assessed values.
MODELLING_NAMES = {
    **READABLE_NAMES,
    "landtaxvaluedollarcnt": "land_value",
    "taxvaluedollarcnt": "total_tax",
}
