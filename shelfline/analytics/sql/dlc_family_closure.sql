WITH RECURSIVE family (game_appid, addon_appid, depth) USING KEY (game_appid, addon_appid) AS (
    SELECT appid, appid, 0 FROM newest_details WHERE type = 'game'
    UNION ALL
    SELECT DISTINCT game_appid, addon, depth + 1
    FROM family step JOIN app_addons ON appid = addon_appid
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.family seen WHERE seen.game_appid = step.game_appid AND seen.addon_appid = addon
    )
)
SELECT *, addon_appid IN (SELECT appid FROM newest_details) AS known FROM family WHERE depth > 0
