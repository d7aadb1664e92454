SELECT appid, trim(replace(piece, '*', ''), ' ') AS language_name, bool_or(contains(piece, '*')) AS has_audio
FROM (
    SELECT appid,
           unnest(string_split(regexp_replace(split_part(supported_languages, '<br>', 1), '<[^>]*>', '', 'g'), ','))
               AS piece
    FROM newest_details WHERE supported_languages NOT IN ('', 'nan', 'None')
)
WHERE language_name <> ''
GROUP BY ALL
