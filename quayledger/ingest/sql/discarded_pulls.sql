-- uses: judged_responses
SELECT pull_id, unnest(request), bad_responses, array_to_string(missing, ' ') AS missing_prefixes,
       if(bad_responses > 0, 'failed_request', 'unfinished') AS reason
FROM (
    SELECT pull_id, min(struct_pack(flow, geo_level, req_year, req_month)) AS request,
           count(*) FILTER (NOT good) AS bad_responses, list(if(good, commodity_prefix, '')) AS answered,
           [digit || '*' FOR digit IN range(1, 10) IF NOT list_contains(answered, digit || '*')] AS missing
    FROM judged_responses GROUP BY pull_id
)
WHERE len(missing) > 0
