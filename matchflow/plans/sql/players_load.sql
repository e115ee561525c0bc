-- uses: landed_files
SELECT TRY_CAST(r ->> 'id' AS BIGINT) AS id, r ->> 'self' AS self, r ->> 'name' AS name, r ->> 'category' AS category,
       r ->> 'side' AS side, TRY_CAST(r ->> '$.ranking.points' AS BIGINT) AS ranking_points,
       r ->> '$.ranking.tier' AS ranking_tier, r ->> '$.connections.pair' AS connections_pair,
       r ->> '$.profile.hand' AS profile_hand, r ->> '$.profile.origin.town' AS profile_origin_town,
       r ->> '$.profile.origin.land' AS profile_origin_land, from_json(r -> 'aliases', '["VARCHAR"]') AS aliases
FROM (SELECT unnest(records) AS r FROM landed_files WHERE feed = 'player')
WHERE json_type(r) = 'OBJECT'
