-- The feeds' conventions, stated once for all cross-check statements. These favour plainness over speed.
WITH stats AS (
    SELECT * EXCLUDE (low, high),
           CASE WHEN low < high THEN low END AS owners_low,
           CASE WHEN low < high THEN high END AS owners_high,
           TRY_CAST(regexp_extract(price, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS price_number,
           TRY_CAST(regexp_extract(initialprice, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS initialprice_number,
           TRY_CAST(regexp_extract(discount, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS discount_number,
           CASE WHEN positive >= 0 AND negative >= 0 THEN positive / nullif(positive + negative, 0) END
               AS positive_share
    FROM (
        SELECT *,
               TRY_CAST(replace(regexp_extract(owners, '^([\d,]+) \.\. [\d,]+$', 1), ',', '') AS BIGINT) AS low,
               TRY_CAST(replace(regexp_extract(owners, '^[\d,]+ \.\. ([\d,]+)$', 1), ',', '') AS BIGINT) AS high
        FROM app_stats
    )
),
daily_stats AS (
    SELECT * FROM stats WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid, snapshot_date ORDER BY record_id DESC) = 1
),
newest_stats AS (
    SELECT * FROM daily_stats QUALIFY row_number() OVER (PARTITION BY appid ORDER BY snapshot_date DESC) = 1
),
details AS (
    SELECT *,
           TRY_CAST(regexp_extract(store_appid, '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS appid,
           coalesce(type, '') IN ('', 'nan', 'None') AS is_stub
    FROM app_details
),
newest_details AS (
    SELECT * FROM details WHERE appid IS NOT NULL AND NOT is_stub
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY snapshot_date DESC, record_id DESC) = 1
),

-- The stats feed: each page's winning response, and its members.
crawl_pages AS (
    SELECT collector_id, snapshot_date, page,
           max(fetch_id) FILTER (doc IS NOT NULL) AS fetch_id,
           arg_max(doc, fetch_id) AS doc
    FROM (
        SELECT *, CASE WHEN http_status < 400 AND regexp_matches(body, '^\s*\{\s*"')
                       THEN TRY_CAST(body AS JSON) END AS doc
        FROM stats_pages WHERE page BETWEEN 0 AND 1000
    )
    GROUP BY ALL
),
crawl_ends AS (
    SELECT collector_id, snapshot_date,
           (list(page ORDER BY page) FILTER (doc IS NULL))[5] AS stop_page,
           coalesce(stop_page, max(page)) AS end_page
    FROM crawl_pages GROUP BY collector_id, snapshot_date
),
page_rows AS (
    SELECT collector_id, snapshot_date, page, fetch_id, member_no,
           numbers['appid'] AS appid, m ->> 'name' AS name, m ->> 'developer' AS developer,
           m ->> 'publisher' AS publisher,
           CASE WHEN json_exists(m, '$.score_rank') THEN coalesce(m ->> 'score_rank', 'None') ELSE 'nan' END
               AS score_rank,
           numbers['positive'] AS positive, numbers['negative'] AS negative, numbers['userscore'] AS userscore,
           m ->> 'owners' AS owners,
           numbers['average_forever'] AS average_forever, numbers['average_2weeks'] AS average_2weeks,
           numbers['median_forever'] AS median_forever, numbers['median_2weeks'] AS median_2weeks,
           m ->> 'price' AS price, m ->> 'initialprice' AS initialprice, m ->> 'discount' AS discount,
           numbers['ccu'] AS ccu
    FROM (
        SELECT *, map(json_keys(m), [TRY_CAST(regexp_extract(v::VARCHAR, '^-?\d+$') AS BIGINT)
                                     FOR v IN json_extract(m, '$.*')]) AS numbers
        FROM (SELECT * EXCLUDE (doc), unnest(json_extract(doc, '$.*')) AS m,
                     generate_subscripts(json_extract(doc, '$.*'), 1) AS member_no FROM crawl_pages)
        WHERE json_type(m) = 'OBJECT'
    )
),
crawl_rows AS (
    SELECT page_rows.* EXCLUDE (fetch_id, member_no)
    FROM page_rows JOIN crawl_ends USING (collector_id, snapshot_date) WHERE page <= end_page
),

-- The details feed: each response once, and the last answers as text.
responses AS (
    SELECT *, CASE WHEN success = 'true' AND json_type(envelope, '$.data') = 'OBJECT'
                   THEN json_extract(envelope, '$.data') END AS data
    FROM (
        SELECT DISTINCT *, body IS NOT DISTINCT FROM 'null' AS is_throttled,
               json_extract(TRY_CAST(body AS JSON), '$."' || appid || '"') AS envelope,
               json_extract(envelope, '$.success')::VARCHAR AS success
        FROM detail_payloads
    )
),
last_answers AS (
    SELECT *, date_trunc('week', fetched_at)::DATE AS snapshot_date FROM responses WHERE NOT is_throttled
    QUALIFY row_number() OVER (PARTITION BY collector_id, appid, snapshot_date
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
new_records AS (
    SELECT collector_id, snapshot_date, appid,
           map(json_keys(record), [CASE coalesce(v::VARCHAR, 'null') WHEN 'null' THEN 'None' WHEN 'true' THEN 'True'
                                        WHEN 'false' THEN 'False' ELSE json_extract_string(v, '$') END
                                   FOR v IN json_extract(record, '$.*')]) AS texts
    FROM (SELECT *, coalesce(data, json_object('name', name, 'store_appid', appid)) AS record FROM last_answers)
),

-- Every distinct nested text, as JSON under the strict reading and under the literal one.
nested_texts AS (
    SELECT column_name, text FROM app_details UNPIVOT (text FOR column_name IN (
        dlc, pc_requirements, mac_requirements, linux_requirements, developers, publishers, packages,
        package_groups, platforms, metacritic, categories, genres, screenshots, movies, recommendations,
        release_date, support_info, content_descriptors, price_overview))
    UNION
    SELECT column_name, texts[column_name]
    FROM (SELECT texts, unnest(['price_overview', 'metacritic', 'categories', 'genres']) AS column_name
          FROM new_records)
),
nested AS (
    SELECT column_name, text,
           TRY_CAST(array_to_string(tokens, '') AS JSON) AS strict_value,
           TRY_CAST(array_to_string([
               CASE WHEN t[1] = '"' THEN replace(replace(t, '\\', '\u005c'), '\x', '\u00')
                    ELSE replace(replace(replace(t, 'None', 'null'), 'True', 'true'), 'False', 'false') END
               FOR t IN tokens], '') AS JSON) AS literal_value
    FROM (
        SELECT *, [CASE WHEN length(t) > 1 AND t[1] IN ('''', '"')
                        THEN concat('"', array_to_string([
                                 CASE p WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE p END
                                 FOR p IN regexp_extract_all(t[2:-2], '\\.|"|[^\\"]+')], ''), '"')
                        ELSE t END
                   FOR t IN regexp_extract_all(text, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^''"]+|.')] AS tokens
        FROM nested_texts WHERE regexp_matches(text, '^\s*[\[{]')
    )
),
literal_items AS (
    SELECT column_name, text, unnest(items) AS item, generate_subscripts(items, 1)::INT AS pos
    FROM (SELECT *, json_extract(literal_value, '$[*]') AS items FROM nested)
),
prices AS (
    SELECT text AS price_overview, v ->> 'currency' AS currency,
           TRY_CAST(regexp_extract((v -> 'initial')::VARCHAR, '^-?\d+$') AS INT) AS initial,
           TRY_CAST(regexp_extract((v -> 'final')::VARCHAR, '^-?\d+$') AS INT) AS final,
           TRY_CAST((v -> 'discount_percent')::VARCHAR AS FLOAT) AS discount_percent,
           v ->> 'initial_formatted' AS initial_formatted, v ->> 'final_formatted' AS final_formatted
    FROM (SELECT text, strict_value AS v FROM nested WHERE column_name = 'price_overview')
),
scores AS (
    SELECT text AS metacritic,
           TRY_CAST(regexp_extract((strict_value -> 'score')::VARCHAR, '^-?\d+$') AS INT) AS score,
           strict_value ->> 'url' AS url
    FROM nested WHERE column_name = 'metacritic'
),
tag_items AS (
    SELECT column_name, text, unnest(CASE json_type(strict_value) WHEN 'OBJECT' THEN [strict_value]
                                          ELSE json_extract(strict_value, '$[*]') END) AS item
    FROM nested WHERE column_name IN ('categories', 'genres')
),
category_items AS (
    SELECT text AS categories, TRY_CAST(regexp_extract((item -> 'id')::VARCHAR, '^-?\d+$') AS INT) AS id,
           item ->> 'description' AS description
    FROM tag_items WHERE column_name = 'categories'
),
genre_items AS (
    SELECT text AS genres, TRY_CAST(regexp_extract(item ->> 'id', '^ *([-+]?\d+) *$', 1) AS INT) AS id,
           item ->> 'description' AS description
    FROM tag_items WHERE column_name = 'genres'
),

-- Facts of each app's newest record.
app_genres AS (
    SELECT DISTINCT appid, id AS genre_id FROM newest_details JOIN genre_items USING (genres) WHERE id IS NOT NULL
),
app_categories AS (
    SELECT DISTINCT appid, id AS category_id
    FROM newest_details JOIN category_items USING (categories) WHERE id IS NOT NULL
),
app_addons AS (
    SELECT DISTINCT appid, TRY_CAST(regexp_extract(item::VARCHAR, '^-?\d+$') AS BIGINT) AS addon
    FROM newest_details JOIN literal_items ON column_name = 'dlc' AND text = dlc WHERE addon <> appid
),
app_studios AS (
    SELECT appid, column_name[:-2] AS credit_role, pos, trim(item ->> '$', ' ') AS studio
    FROM (SELECT * FROM newest_details UNPIVOT (text FOR column_name IN (developers, publishers)))
    JOIN literal_items USING (column_name, text)
    WHERE json_type(item) = 'VARCHAR' AND studio <> ''
),
typed_facts AS (
    SELECT DISTINCT record_id,
           CASE WHEN json_type(p.literal_value, '$.windows') = 'BOOLEAN'
                THEN (p.literal_value ->> 'windows') = 'true' END AS on_windows,
           CASE WHEN json_type(p.literal_value, '$.mac') = 'BOOLEAN'
                THEN (p.literal_value ->> 'mac') = 'true' END AS on_mac,
           CASE WHEN json_type(p.literal_value, '$.linux') = 'BOOLEAN'
                THEN (p.literal_value ->> 'linux') = 'true' END AS on_linux,
           TRY_CAST(regexp_extract((c.literal_value -> 'total')::VARCHAR, '^-?\d+$') AS BIGINT)
               AS recommendation_count,
           CASE WHEN json_type(r.literal_value, '$.coming_soon') = 'BOOLEAN'
                THEN (r.literal_value ->> 'coming_soon') = 'true' END AS coming_soon,
           CASE WHEN json_type(r.literal_value, '$.date') = 'VARCHAR' THEN r.literal_value ->> 'date' END
               AS release_text
    FROM app_details
    LEFT JOIN nested p ON p.column_name = 'platforms' AND p.text = platforms
    LEFT JOIN nested c ON c.column_name = 'recommendations' AND c.text = recommendations
    LEFT JOIN nested r ON r.column_name = 'release_date' AND r.text = release_date
)
