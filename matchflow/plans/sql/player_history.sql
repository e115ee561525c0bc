WITH sightings AS (
    SELECT id AS player_id, fetched_at, name, side, connections.pair FROM player_docs
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY doc_seq DESC) = 1
), starts AS (
    SELECT * FROM sightings
    QUALIFY [name, side, pair] IS DISTINCT FROM
        lag([name, side, pair]) OVER (PARTITION BY player_id ORDER BY fetched_at)
)
SELECT player_id, (row_number() OVER in_time)::INT AS version, name, side, pair, fetched_at AS valid_from,
       lead(fetched_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW in_time AS (PARTITION BY player_id ORDER BY fetched_at)
