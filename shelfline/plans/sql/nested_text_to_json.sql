SELECT * FROM (
    SELECT record_id, column_name, json(literal_value)::VARCHAR AS converted
    FROM (SELECT DISTINCT * EXCLUDE (collector_id, snapshot_date, batch_num, written_at) FROM app_details)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
    LEFT JOIN nested USING (column_name, text)
)
PIVOT (first(converted) FOR column_name IN (
    'dlc', 'pc_requirements', 'mac_requirements', 'linux_requirements', 'developers', 'publishers', 'packages',
    'package_groups', 'platforms', 'metacritic', 'categories', 'genres', 'screenshots', 'movies', 'recommendations',
    'release_date', 'support_info', 'content_descriptors', 'price_overview'))
