SELECT DISTINCT record_id, snapshot_date, appid,
       concat_ws(',',
           if(appid IS NOT NULL, NULL, 'appid'),
           if(trim(name, ' ') <> '', NULL, 'name'),
           if(positive >= 0 AND negative >= 0 AND ccu >= 0, NULL, 'counts'),
           if(owners_low IS NOT NULL, NULL, 'owners'),
           if(price IS NULL AND initialprice IS NULL AND discount IS NULL
              OR price_number <= initialprice_number AND discount_number <= 100, NULL, 'price'),
           if(appid IS NULL OR record_id = max(record_id) OVER (PARTITION BY appid, snapshot_date), NULL, 'superseded')
       ) AS reasons
FROM stats QUALIFY reasons <> ''
