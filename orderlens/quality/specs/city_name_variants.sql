WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(city)), ' +', ' ', 'g'), ' ') AS city_key,
           count() OVER (PARTITION BY state, city) AS uses
    FROM typed_points
)
SELECT state, city_key, count() AS points, count(DISTINCT zip_code_prefix) AS zips, count(DISTINCT city) AS spellings,
       first(city ORDER BY uses DESC, city) AS usual_spelling
FROM keyed
WHERE city_key <> ''
GROUP BY 1, 2
