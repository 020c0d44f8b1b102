SELECT feed, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200 OR coalesce(body, '') = '') AS failures,
       sum(strlen(coalesce(body, '')))::BIGINT AS body_bytes
FROM (
    SELECT 'monthly' AS feed, fetched_at, http_status, body FROM monthly_responses
    UNION ALL SELECT dataset, fetched_at, http_status, body FROM sdmx_responses
)
GROUP BY ALL
