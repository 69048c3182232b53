-- uses: draws
SELECT row_key,
       CASE WHEN draw / 2 ** 64 + 0.5 <= 0.2 THEN 'test'
            WHEN draw / 2 ** 64 + 0.5 <= 0.44 THEN 'validate'
            ELSE 'train' END AS split
FROM predictions_2017 JOIN draws ON draws.id = row_key
