-- uses: draws
SELECT row_key, parcelid,
       CASE WHEN row_number() OVER (ORDER BY draw) <= (count(*) OVER () + 4) // 5 THEN 'test'
            WHEN row_number() OVER (ORDER BY draw DESC) <= count(*) OVER () * 4 // 5 * 7 // 10
                THEN 'train'
            ELSE 'validate' END AS split
FROM predictions_2017 JOIN draws ON draws.id = row_key
