-- The sales with NaN as null.
SELECT * REPLACE (if(isnan(logerror), NULL, logerror) AS logerror) FROM predictions_2017
