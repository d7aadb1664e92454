SELECT appid, pos AS group_pos, offer_pos,
       CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> 'name' END AS group_name,
       TRY_CAST(regexp_extract((offer -> 'packageid')::VARCHAR, '^-?\d+$') AS BIGINT) AS packageid,
       CASE WHEN json_type(offer, '$.option_text') = 'VARCHAR' THEN offer ->> 'option_text' END AS option_text,
       CASE (offer -> 'is_free_license')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_free_license,
       TRY_CAST(regexp_extract((offer -> 'price_in_cents_with_discount')::VARCHAR, '^-?\d+$') AS BIGINT) AS price_cents
FROM (
    SELECT appid, pos, item, unnest(json_extract(item, '$.subs[*]')) AS offer,
           generate_subscripts(json_extract(item, '$.subs[*]'), 1)::INT AS offer_pos
    FROM newest_details JOIN literal_items ON column_name = 'package_groups' AND text = package_groups
)
