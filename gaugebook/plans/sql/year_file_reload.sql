WITH reissued AS (SELECT file_year, element, obs_value FROM daily_rows WHERE file_year IN (2021, 2022))
SELECT file_year, element, count(*) AS row_count, sum(obs_value)::BIGINT AS value_sum
FROM (
    SELECT file_year, element, obs_value FROM observations ANTI JOIN reissued USING (file_year)
    UNION ALL
    FROM reissued
)
GROUP BY file_year, element
