-- With three clusters for at most three codes, each code is a cluster of its own.
SELECT place_name, if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude, main_language,
       CASE main_language WHEN 'English' THEN 0 WHEN 'French' THEN 1 WHEN 'German' THEN 2 END
           AS language_code,
       if(language_code IS NULL, NULL, dense_rank() OVER (ORDER BY language_code) - 1)::INT
           AS cluster_id
FROM places
