-- uses: trade_rows
SELECT *, row_number() OVER (PARTITION BY flow, year ORDER BY total_value DESC, port)::INT AS rank_no
FROM (
    SELECT flow, year, port, sum(value_mo) AS total_value,
           sum(coalesce(air_val_mo, 0)) / sum(value_mo) AS air_share,
           sum(coalesce(ves_val_mo, 0)) / sum(value_mo) AS vessel_share,
           sum(value_mo - coalesce(air_val_mo, 0) - coalesce(ves_val_mo, 0)) AS other_value,
           sum(coalesce(air_wgt_mo, 0) + coalesce(ves_wgt_mo, 0)) / 1000 AS tonnes,
           first(chapter ORDER BY chapter_value DESC, chapter) AS top_chapter
    FROM (
        SELECT *, sum(value_mo) OVER (PARTITION BY flow, year, port, chapter) AS chapter_value
        FROM trade_rows WHERE geo_level = 'port'
    )
    GROUP BY ALL
)
