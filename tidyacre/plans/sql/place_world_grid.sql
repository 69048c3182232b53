SELECT least(floor((longitude + 180) / 5), 71)::INT AS x_cell,
       least(floor((latitude + 90) / 5), 35)::INT AS y_cell,
       count(*) AS n_places,
       count(*) FILTER (main_language = 'English') AS n_english,
       count(*) FILTER (main_language = 'French') AS n_french,
       count(*) FILTER (main_language = 'German') AS n_german
FROM places
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND NOT isnan(longitude + latitude)
GROUP BY ALL
