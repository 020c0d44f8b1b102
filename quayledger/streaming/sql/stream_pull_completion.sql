-- uses: judged_responses
WITH prefixes AS (
    SELECT pull_id, count(*) AS n, count(*) FILTER (NOT good) AS bad, min(fetched_at) AS asked_at,
           min(fetched_at) FILTER (good AND commodity_prefix SIMILAR TO '[1-9]\*') AS answered_at
    FROM judged_responses GROUP BY pull_id, commodity_prefix
)
SELECT pull_id, sum(n)::BIGINT AS responses, sum(bad)::BIGINT AS bad_responses,
       count(answered_at)::INT AS prefixes_done,
       CASE WHEN prefixes_done = 9 THEN 'complete' WHEN bad_responses > 0 THEN 'failed' ELSE 'open' END AS status,
       make_timestamp(epoch_us(min(asked_at))) AS started_at,
       if(prefixes_done = 9, make_timestamp(epoch_us(max(answered_at))), NULL) AS completed_at
FROM prefixes GROUP BY pull_id
