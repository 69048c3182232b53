-- uses: sold_homes
WITH fences AS (
    SELECT county,
           quantile_cont(logerror, 0.25) AS q1,
           quantile_cont(logerror, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sold_homes
    GROUP BY county
)
SELECT row_key, parcelid, county, logerror,
       if(logerror < lower_fence, 'low', 'high') AS side,
       if(logerror < lower_fence, lower_fence, upper_fence) AS fence
FROM sold_homes JOIN fences USING (county)
WHERE logerror < lower_fence OR logerror > upper_fence
