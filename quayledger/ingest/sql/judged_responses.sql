-- Monthly responses with their arrays, and whether they are good.
SELECT *, coalesce(http_status = 200 AND len(arrays) > 0 AND all_text
                   AND len(list_distinct([len(cells) FOR cells IN arrays])) = 1, false) AS good
FROM (
    SELECT *, from_json(document, '[["VARCHAR"]]') AS arrays,
           list_has_all(['ARRAY'], json_type(document, '$[*]'))
           AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*][*]')) AS all_text
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM monthly_responses)
)
