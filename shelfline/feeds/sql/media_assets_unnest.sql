SELECT appid, 'header' AS asset_kind, 1 AS asset_pos, header_image AS full_url,
       NULL::VARCHAR AS small_url, NULL::VARCHAR AS title, NULL::BOOLEAN AS highlight
FROM newest_details WHERE header_image NOT IN ('', 'nan', 'None')
UNION ALL
SELECT appid, 'screenshot', pos,
       CASE WHEN json_type(item, '$.path_full') = 'VARCHAR' THEN item ->> 'path_full' END,
       CASE WHEN json_type(item, '$.path_thumbnail') = 'VARCHAR' THEN item ->> 'path_thumbnail' END, NULL, NULL
FROM newest_details JOIN literal_items ON column_name = 'screenshots' AND text = screenshots
UNION ALL
SELECT appid, 'movie', pos,
       CASE WHEN json_type(item, '$.mp4.max') = 'VARCHAR' THEN item ->> '$.mp4.max' END,
       CASE WHEN json_type(item, '$.mp4."480"') = 'VARCHAR' THEN item ->> '$.mp4."480"' END,
       CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> 'name' END,
       CASE (item -> 'highlight')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
FROM newest_details JOIN literal_items ON column_name = 'movies' AND text = movies
