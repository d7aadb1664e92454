SELECT collector_id, snapshot_date,
       CASE WHEN fields IS NULL THEN 'unreadable' WHEN ends_with(fields[2], '(0).parquet') THEN 'finished'
            ELSE 'stopped' END AS run_state,
       CASE WHEN regexp_full_match(fields[1], '\d\d-\d\d-\d\d-\d\d:\d\d:\d\d')
            THEN try_strptime('20' || fields[1], '%Y-%m-%d-%H:%M:%S') END AS logged_at,
       fields[2] AS list_path, fields[3]::INT AS batch_num, line_count
FROM (
    SELECT collector_id, snapshot_date, count(*) AS line_count,
           regexp_replace(arg_min(line_text, line_no), '^\s+|\s+$', '', 'g') AS line,
           CASE WHEN regexp_full_match(line, '[^,]*,[^,]*,\d{1,9}') THEN string_split(line, ',') END AS fields
    FROM resume_log GROUP BY collector_id, snapshot_date
)
