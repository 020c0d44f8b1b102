-- uses: judged_responses
WITH months AS (
    SELECT ['import', 'export'][n % 2 + 1] AS flow, ['hs', 'port', 'state'][n // 2 % 3 + 1] AS geo_level,
           (2020 + n // 72)::INT AS req_year, (n // 6 % 12 + 1)::INT AS req_month
    FROM range(432) AS numbers(n)
), fetched AS (
    SELECT flow, geo_level, req_year, req_month, pull_id, count(*) FILTER (NOT good) AS bad,
           count(DISTINCT commodity_prefix) FILTER (good AND commodity_prefix SIMILAR TO '[1-9]\*') AS prefixes
    FROM judged_responses GROUP BY ALL
)
SELECT flow, geo_level, req_year, req_month, count(pull_id) AS pulls, count(*) FILTER (prefixes = 9) AS complete_pulls,
       coalesce(sum(bad), 0)::BIGINT AS bad_responses,
       CASE WHEN complete_pulls > 0 THEN 'landed' WHEN pulls = 0 THEN 'missing' ELSE 'failed' END AS status
FROM months LEFT JOIN fetched USING (flow, geo_level, req_year, req_month)
GROUP BY flow, geo_level, req_year, req_month
