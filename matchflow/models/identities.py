"""Entity resolution for the player names in stored matches.

Stored matches have names only. Match documents and player crawls have names with ids, along with partners
and opponents. Spelling variants are first mapped to a canonical spelling. If several registered players share
a spelling, the other players in the match disambiguate it. A spelling with no registered player is split into
one person per connected cluster of partners and opponents. A cluster that appears only in categories where no
registered player with that spelling plays is treated as an unlisted namesake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchflow.functions.columns import named
from matchflow.functions.names import normalize_name
from matchflow.layers.bronze import get_latest_documents, current_matches, union_batches
from matchflow.layers.results import appearances
from matchflow.operators.checkpoints import (
    checkpoint,
    checkpoint_iteration,
    checkpoint_with_metrics,
)
from matchflow.operators.graphs import connected_components, find_roots
from matchflow.operators.joins import (
    LookupJoin,
    lookup_join,
    disable_broadcast,
    estimate_size_in_bytes,
)
from matchflow.operators.spelling import find_pairs_one_edit_apart
from matchflow.schemas import NAME_COLUMNS
from matchflow.session import run_concurrently

# Vote weight for each kind of evidence: the candidate was seen in the same match, with the same
# partner, in the same category, or in a match with the same player.
EVIDENCE_WEIGHTS = {"match": 100, "partner": 8, "category": 6, "met": 3}

# A cluster with fewer matches than this is too small to count as a separate person.
MIN_CLUSTER_MATCHES = 3

_SLOT_KEY = ("id", "team", "side")


def resolve_identities(
    matches: DataFrame, match_docs: DataFrame, player_docs: DataFrame
) -> DataFrame:
    """Return one row per name in each current match: `id`, `team`, `side`, `name`, `person`, `player_id`, `method`.

    `person` is never null. It is `player:<id>`, or `name:<canonical spelling>:<one of their match ids>` for
    someone who appears in no document. `method` is one of

        name          the spelling matches exactly one registered player
        spelling      the name is a misspelling of exactly one registered player's name
        company       several players match, and partners, opponents or category identify this one
        guess         several players match and no evidence separates them, so the most frequent is used
        unregistered  no registered player matches
        outing        as above, but the cluster is too small to classify, so it is merged into the largest
        namesake      registered players match, but none of them plays in this cluster's category
    """
    mentions = _canonicalise_spellings(
        _extract_mentions(matches, match_docs, player_docs)
    )
    spelling_counts = checkpoint(
        mentions.filter("player_id IS NOT NULL")
        .groupBy("spelling", "player_id")
        .count()
    )
    candidate_stats = spelling_counts.groupBy("spelling").agg(
        *named(
            owners="count(*)", most_seen="max_by(player_id, struct(count, player_id))"
        )
    )
    mentions = checkpoint(lookup_join(mentions, candidate_stats, ["spelling"], "left"))
    evidence = checkpoint(
        union_batches(
            _extract_evidence(mentions),
            _extract_crawled_partners(spelling_counts, player_docs),
        )
    )

    player_id = "if(circle IS NULL, coalesce(chosen, most_seen), NULL)"
    method = """CASE WHEN owners IS NULL THEN if(is_outing, 'outing', 'unregistered')
                     WHEN circle IS NOT NULL THEN 'namesake'
                     WHEN chosen IS NOT NULL THEN 'company' WHEN owners > 1 THEN 'guess'
                     WHEN spelling = folded THEN 'name' ELSE 'spelling' END"""
    person = f"coalesce(concat('player:', {player_id}), concat('name:', spelling, ':', circle))"
    assignments, clusters = run_concurrently(
        matches.sparkSession,
        lambda: _disambiguate_namesakes(evidence),
        lambda: _cluster_unlisted_players(mentions),
    )
    return (
        mentions.filter("source = 'stored'")
        .join(assignments, list(_SLOT_KEY), "left")
        .join(clusters, list(_SLOT_KEY), "left")
        .select(
            *_SLOT_KEY,
            "name",
            *named(person=person, player_id=player_id, method=method),
        )
    )


def _extract_mentions(
    matches: DataFrame, match_docs: DataFrame, player_docs: DataFrame
) -> DataFrame:
    """Union the names from all three sources, with their normalised form (`folded`) and any known match and player."""
    stored = appearances(
        current_matches(matches, "category", *NAME_COLUMNS)
    ).selectExpr("'stored' AS source", *_SLOT_KEY, "category", "player AS name")
    documented = (
        get_latest_documents(match_docs, "category", "players")
        .selectExpr(
            "id",
            "category",
            "stack(2, 1, players.team_1, 2, players.team_2) AS (team, members)",
        )
        .selectExpr("*", "explode(members) AS member")
        .selectExpr(
            "'documented' AS source",
            "id",
            "team",
            "category",
            "member.name",
            "member.id AS player_id",
        )
    )
    crawled = player_docs.selectExpr(
        "'crawled' AS source", "category", "name", "id AS player_id"
    ).distinct()
    mentions = checkpoint(
        union_batches(stored, documented, crawled).filter("name IS NOT NULL")
    )
    return lookup_join(
        mentions,
        mentions.select("name").distinct().withColumn("folded", normalize_name("name")),
        ["name"],
    )


def _join_co_players(
    targets: DataFrame, mentions: DataFrame, name_col: str
) -> DataFrame:
    """Join each row of `targets` to the `other` names in the same match, with an `is_partner` flag."""
    lineups = mentions.selectExpr(
        "source", "id", "team AS other_team", f"{name_col} AS other"
    )
    return (
        targets.join(disable_broadcast(lineups), ["source", "id"])
        .filter(f"other <> {name_col}")
        .selectExpr(*targets.columns, "other", "other_team = team AS is_partner")
    )


def _canonicalise_spellings(mentions: DataFrame) -> DataFrame:
    """Add each name's canonical `spelling`.

    A normalised name with no registered player is treated as a misspelling of a higher-ranked name at edit
    distance one, if that name is registered or shares a co-player with it. Corrections apply transitively.
    """
    rank_expr = (
        "struct(count(player_id) > 0 AS is_owned, count(*) AS seen, folded AS text)"
    )
    names = checkpoint(
        mentions.filter("folded <> ''")
        .groupBy("folded")
        .agg(*named(standing=rank_expr))
    )
    candidate_pairs = checkpoint(
        find_pairs_one_edit_apart(
            names.filter("NOT standing.is_owned").select("folded"),
            names.select("folded"),
        )
        .join(names.toDF("text", "standing"), "text")
        .join(names.toDF("known", "known_standing"), "known")
        .filter("known_standing > standing")
    )
    candidate_names = candidate_pairs.selectExpr(
        "explode(array(text, known)) AS folded"
    ).distinct()
    targets = lookup_join(mentions, candidate_names, ["folded"], "semi")
    co_players = checkpoint(
        _join_co_players(targets, mentions, "folded")
        .select("folded", "other")
        .distinct()
    )
    overlap_counts = (
        lookup_join(
            co_players.toDF("text", "other"),
            candidate_pairs.select("text", "known"),
            ["text"],
        )
        .join(co_players.toDF("known", "other"), ["known", "other"], "semi")
        .groupBy("text", "known")
        .agg(*named(shared="count(*)"))
    )
    corrections = (
        candidate_pairs.join(overlap_counts, ["text", "known"], "left")
        .filter("shared > 0 OR known_standing.is_owned")
        .groupBy(*named(node="text"))
        .agg(
            *named(parent="max_by(known, struct(coalesce(shared, 0), known_standing))")
        )
        .selectExpr("stack(2, node, parent, parent, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(*named(parent="max(parent)"))
    )
    corrected = lookup_join(
        mentions,
        find_roots(corrections).selectExpr("node AS folded", "root"),
        ["folded"],
        "left",
    )
    return corrected.select(
        *mentions.columns, *named(spelling="coalesce(root, folded)")
    )


def _find_ambiguous_slots(mentions: DataFrame) -> DataFrame:
    """Return the stored slots whose spelling may refer to an unlisted player, with an `is_foreign` flag.

    The flag is true if no registered player with that spelling plays in the slot's category. Their categories come
    from the documents, falling back to the spelling's most frequent stored category. It is null without a category.
    """
    mentions = mentions.withColumn(
        "category", expr("nullif(lower(trim(category)), '')")
    )
    aggregations = {
        "listed": "count(player_id)",
        "matches": "count_if(source = 'stored')",
        "first_match": "min(id)",
    }
    categorised = mentions.filter("owners > 0 AND category IS NOT NULL")
    category_stats = categorised.groupBy("spelling", "category").agg(
        *named(**aggregations)
    )
    is_primary = "row_number() OVER (PARTITION BY spelling ORDER BY listed DESC, matches DESC, first_match, category) = 1"
    foreign_matches = "sum(if(is_foreign, matches, 0)) OVER (PARTITION BY spelling)"
    ambiguous = checkpoint(
        category_stats.select(
            "*", *named(is_foreign=f"listed = 0 AND NOT {is_primary}")
        )
        .select(
            "spelling",
            "category",
            "is_foreign",
            *named(foreign_matches=foreign_matches),
        )
        .filter(f"foreign_matches >= {MIN_CLUSTER_MATCHES}")
    )
    stored = mentions.filter("source = 'stored'")
    registered = lookup_join(
        stored, ambiguous.select("spelling").distinct(), ["spelling"], "semi"
    )
    registered = lookup_join(
        registered, ambiguous.drop("foreign_matches"), ["spelling", "category"], "left"
    )
    return union_batches(registered, stored.filter("owners IS NULL"))


def _cluster_unlisted_players(mentions: DataFrame) -> DataFrame:
    """Cluster unlisted players' stored slots by shared co-players. `circle` is the cluster's lowest match id."""
    ambiguous = checkpoint(
        _find_ambiguous_slots(mentions).select(
            "*", *named(node="xxhash64(spelling, id, 'match')")
        )
    )
    co_players = _join_co_players(
        ambiguous, mentions.filter("source = 'stored'"), "spelling"
    )
    edges = co_players.selectExpr("node", "xxhash64(spelling, other, 'company')").union(
        ambiguous.select("node", "node")
    )
    slots = ambiguous.join(connected_components(edges), "node")
    slots = checkpoint(
        slots.select(*_SLOT_KEY, "spelling", "label", "owners", "is_foreign")
    )

    clusters = slots.groupBy("spelling", "label", "owners").agg(
        *named(
            matches="count(DISTINCT id)",
            first_match="min(id)",
            is_foreign="bool_and(is_foreign)",
        )
    )
    meets_min_size = f"matches >= {MIN_CLUSTER_MATCHES}"
    cluster_id = f"if({meets_min_size}, first_match, usual)"
    clusters = clusters.filter(f"owners IS NULL OR (is_foreign AND {meets_min_size})")
    largest = clusters.groupBy("spelling").agg(
        *named(usual="max_by(first_match, struct(matches, first_match))")
    )
    cluster_lookup = lookup_join(clusters, largest, ["spelling"]).withColumn(
        "circle", expr(cluster_id)
    )
    cluster_lookup = cluster_lookup.select(
        "label", "circle", *named(is_outing="circle <> first_match")
    )
    return lookup_join(slots, cluster_lookup, ["label"]).select(
        *_SLOT_KEY, "circle", "is_outing"
    )


def _extract_evidence(mentions: DataFrame) -> DataFrame:
    """Return evidence for each mention of a shared spelling: a `kind` from `EVIDENCE_WEIGHTS` and its `value`."""
    namesakes = mentions.filter("owners > 1")
    id_cols = ("source", *_SLOT_KEY, "spelling", "player_id")
    match_evidence = namesakes.selectExpr(
        *id_cols,
        "stack(2, 'match', string(id), 'category', lower(trim(category))) AS (kind, value)",
    )
    co_player_evidence = _join_co_players(namesakes, mentions, "spelling").selectExpr(
        *id_cols,
        "stack(2, 'met', other, 'partner', if(is_partner, other, NULL)) AS (kind, value)",
    )
    return match_evidence.union(co_player_evidence).filter("value IS NOT NULL")


def _extract_crawled_partners(
    spelling_counts: DataFrame, player_docs: DataFrame
) -> DataFrame:
    """Extract partner evidence from the player crawls, whose pair paths end in the two players' ids."""
    top_spellings = spelling_counts.groupBy("player_id").agg(
        *named(spelling="max_by(spelling, struct(count, spelling))")
    )
    pairs = (
        player_docs.selectExpr(
            "id AS player_id",
            "explode(split(substring_index(connections.pair, '/', -1), '-')) AS member",
        )
        .selectExpr("player_id", "try_cast(member AS BIGINT) AS partner_id")
        .filter("partner_id <> player_id")
        .distinct()
    )
    named_pairs = lookup_join(
        lookup_join(pairs, top_spellings, ["player_id"]),
        top_spellings.toDF("partner_id", "value"),
        ["partner_id"],
    )
    return named_pairs.selectExpr("spelling", "player_id", "'partner' AS kind", "value")


def _disambiguate_namesakes(evidence: DataFrame) -> DataFrame:
    """Return the `chosen` player for each stored slot that the evidence resolves.

    Resolved slots feed back as labelled evidence, which covers partners and opponents that appear only in stored
    matches. The labelled set only grows, so the loop terminates once an iteration adds no new rows.
    """
    evidence_cols = ["spelling", "kind", "value", "player_id"]
    unlabelled = evidence.filter("source = 'stored'").drop("player_id")
    labelled, metrics = checkpoint_iteration(
        evidence.select(*evidence_cols).dropna().distinct(), lessons="count(*)"
    )
    assignments = None
    while True:
        votes = _vote_on_candidates(unlabelled, labelled)
        # A slot whose evidence has since become ambiguous keeps its previous assignment.
        if assignments is not None:
            merged = votes.join(
                assignments.toDF(*_SLOT_KEY, "before"), list(_SLOT_KEY), "full"
            )
            votes = merged.select(*_SLOT_KEY, *named(chosen="coalesce(chosen, before)"))
        assignments, _ = checkpoint_iteration(votes)
        resolved = disable_broadcast(assignments.toDF(*_SLOT_KEY, "player_id"))
        inferred = unlabelled.filter("kind IN ('partner', 'met')").join(
            resolved, list(_SLOT_KEY)
        )
        previous_count = metrics["lessons"]
        labelled, metrics = checkpoint_iteration(
            labelled.union(inferred.select(*evidence_cols)).distinct(),
            lessons="count(*)",
        )
        if metrics["lessons"] == previous_count:
            return assignments


def _vote_on_candidates(unlabelled: DataFrame, labelled: DataFrame) -> DataFrame:
    """Pick each slot's candidate by weighted vote, ignoring evidence shared by several candidates."""
    evidence_key = ["spelling", "kind", "value"]
    unambiguous = (
        labelled.groupBy(*evidence_key)
        .agg(*named(candidate="min(player_id)", last_candidate="max(player_id)"))
        .filter("candidate = last_candidate")
        .drop("last_candidate")
    )
    unambiguous, metrics = checkpoint_with_metrics(
        unambiguous, size=estimate_size_in_bytes(unambiguous)
    )
    weight_expr = f"CASE kind {' '.join(f'WHEN {kind!r} THEN {weight}' for kind, weight in EVIDENCE_WEIGHTS.items())} END"
    return (
        LookupJoin.for_loop(unlabelled.select(*evidence_key), metrics["size"])(
            unlabelled, unambiguous, evidence_key
        )
        .groupBy(*_SLOT_KEY, "candidate")
        .agg(*named(votes=f"sum({weight_expr})"))
        .groupBy(*_SLOT_KEY)
        .agg(*named(chosen="max_by(candidate, struct(votes, candidate))"))
    )
