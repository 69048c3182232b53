-- One row per value present in the roll, as text and, where its column is numeric, as a number.
-- uses: roll, roll_columns
SELECT parcel, column_name, column_no, data_type, text_value,
       if(data_type = 'string', NULL, TRY_CAST(text_value AS DOUBLE)) AS number
FROM (UNPIVOT (SELECT parcelid AS parcel, COLUMNS(*)::VARCHAR FROM roll)
      ON COLUMNS(* EXCLUDE (parcel)) INTO NAME column_name VALUE text_value)
JOIN roll_columns USING (column_name)
