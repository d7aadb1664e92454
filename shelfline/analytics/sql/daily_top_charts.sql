SELECT snapshot_date, chart,
       row_number() OVER (PARTITION BY snapshot_date, chart ORDER BY chart_value DESC, ccu DESC NULLS LAST, appid)::INT
           AS chart_pos,
       appid, name, chart_value
FROM (
    SELECT *, unnest(['two_weeks', 'forever', 'owned']) AS chart,
           unnest([average_2weeks, average_forever, owners_low]) AS chart_value
    FROM daily_stats
)
WHERE chart_value > 0 QUALIFY chart_pos <= 100
