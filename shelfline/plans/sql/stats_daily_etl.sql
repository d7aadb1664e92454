SELECT 'stats_all_' || strftime(snapshot_date, '%Y_%m_%d') AS table_name, * FROM crawl_rows
