-- uses: estimated_duty
WITH centred AS (
    SELECT commodity, unnest([printf('%02d', commodity // 10000), 'ALL']) AS chapter,
           ln(1 + effective_rate) - avg(ln(1 + effective_rate)) OVER (PARTITION BY commodity) AS x,
           ln(import_value) - avg(ln(import_value)) OVER (PARTITION BY commodity) AS y
    FROM estimated_duty WHERE effective_rate > -1
), slopes AS (
    SELECT chapter, if(sum(x * x) < 1e-10, NULL, sum(x * y) / sum(x * x)) AS elasticity FROM centred GROUP BY chapter
)
SELECT chapter, count(*) AS observations, count(DISTINCT commodity) AS commodities, elasticity,
       sqrt(sum(pow(y - elasticity * x, 2)) / nullif(greatest(observations - commodities - 1, 0), 0) / sum(x * x))
           AS std_error
FROM centred JOIN slopes USING (chapter) GROUP BY chapter, elasticity
