-- uses: response_rows
WITH latest AS (
    SELECT pull_id, response_id FROM judged_responses WHERE good AND commodity_prefix SIMILAR TO '[1-9]\*'
    QUALIFY row_number() OVER (PARTITION BY pull_id, commodity_prefix ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM response_rows
WHERE response_id IN (SELECT response_id FROM latest QUALIFY count(*) OVER (PARTITION BY pull_id) = 9)
