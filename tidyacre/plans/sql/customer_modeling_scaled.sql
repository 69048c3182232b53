-- uses: customer_modeling
WITH measures AS (
    SELECT * EXCLUDE (is_female) FROM customer_modeling
), scaled AS (
    SELECT customer_id,
           (COLUMNS(* EXCLUDE (customer_id, split))
                - min(COLUMNS(* EXCLUDE (customer_id, split))) FILTER (split = 'train') OVER ())
           / coalesce(nullif(
                 max(COLUMNS(* EXCLUDE (customer_id, split))) FILTER (split = 'train') OVER ()
                 - min(COLUMNS(* EXCLUDE (customer_id, split))) FILTER (split = 'train') OVER (),
                 0), 1)
           AS "\0_scaled"
    FROM measures
)
SELECT * FROM customer_modeling JOIN scaled USING (customer_id)
