-- One row per point entry of every delivered score document.
WITH sets AS (
    SELECT doc_seq, fetched_at, id, unnest(sets) AS s, generate_subscripts(sets, 1) AS set_index FROM score_docs
), games AS (
    SELECT * EXCLUDE (s), s.set_number, unnest(s.games) AS g, generate_subscripts(s.games, 1) AS game_index FROM sets
)
SELECT id AS match_id, set_number, g.game_number, g.game_score AS game_score_start,
       generate_subscripts(g.points, 1)::INT AS point_number, unnest(g.points) AS point_score_start,
       doc_seq, fetched_at, set_index, game_index
FROM games
