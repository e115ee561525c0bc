"""Tests for player name matching and entity resolution. All names are fictional."""

import random
import re
import unicodedata
from itertools import pairwise

import pytest

from matchflow.analytics import names, queries
from matchflow.layers.bronze import flatten_matches
from matchflow.models.identities import resolve_identities
from matchflow.models.queries import resolve_player_identities
from matchflow.operators.spelling import find_pairs_one_edit_apart
from matchflow.schemas import NAME_COLUMNS
from matchflow.sources.datasets import read_datasets
from tests.builders import LOADED_AT, make_df, match_row
from tests.compare import assert_rows_equal, get_reference_rows, collect_rows, run_sql


def normalize_name(name: str) -> str:
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", name)
        if not unicodedata.category(c).startswith("M")
    )
    return re.sub(r"\s+", " ", unaccented.lower(), flags=re.ASCII).strip(" ")


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def make_player_docs_df(spark, *players):
    rows = [
        {"doc_seq": seq, "fetched_at": LOADED_AT, **player}
        for seq, player in enumerate(players)
    ]
    return make_df(spark, "player_docs", rows)


@pytest.mark.parametrize("stem", ["", "the same long beginning of a name " * 3])
def test_pairs_one_edit_apart_match_brute_force(spark, stem):
    rng = random.Random(2)

    def make_random_name() -> str:
        offset = rng.choice([0, len(stem) // 2, len(stem)])
        return (
            stem[:offset]
            + "".join(rng.choices("ab😀", k=rng.randrange(1, 5)))
            + stem[offset:]
        )

    input_names, known_names = (
        {make_random_name() for _ in range(120)} for _ in range(2)
    )
    actual_df = find_pairs_one_edit_apart(
        *(
            make_df(spark, "name STRING", [(name,) for name in side])
            for side in (input_names, known_names)
        )
    )
    assert_rows_equal(
        actual_df,
        [
            (left, right)
            for left in input_names
            for right in known_names
            if is_one_edit_apart(left, right)
        ],
    )


def test_name_links_match_brute_force(spark, data_dir):
    player_rows = collect_rows(
        run_sql(
            data_dir, "SELECT DISTINCT name, id FROM player_docs WHERE name IS NOT NULL"
        )
    )
    known_players = {
        (normalize_name(name), player_id)
        for name, player_id in player_rows
        if normalize_name(name)
    }
    lineup_names = {
        match[column]
        for match in get_reference_rows(data_dir, "stored_matches")
        for column in NAME_COLUMNS
    } - {None}
    expected = []
    for name, normalized in ((name, normalize_name(name)) for name in lineup_names):
        exact_ids = {
            player_id
            for known_name, player_id in known_players
            if known_name == normalized
        }
        ids = exact_ids or {
            player_id
            for known_name, player_id in known_players
            if normalized and is_one_edit_apart(known_name, normalized)
        }
        expected.append(
            (
                name,
                int(not exact_ids) if ids else None,
                len(ids),
                min(ids) if len(ids) == 1 else None,
            )
        )
    assert_rows_equal(queries.link_player_names(spark, data_dir), expected)


def test_name_linking_ignores_case_accents_and_extra_whitespace(spark):
    spellings = ["INÉS  NÚÑEZ", " Inés\tNunez ", "Ines Nunes", "Inøs Nuñes"]
    linked_df = names.link_player_names(
        make_df(spark, "bronze_matches", [match_row(1, spellings)]),
        make_player_docs_df(spark, {"id": 7, "name": "Inés Núñez"}),
    )
    assert_rows_equal(
        linked_df, zip(spellings, [0, 0, 1, None], [1, 1, 1, 0], [7, 7, 7, None])
    )


def test_resolves_ambiguous_and_misspelled_names_by_cooccurrence(spark):
    players_df = make_player_docs_df(
        spark,
        {
            "id": 1,
            "name": "Kim Lee",
            "category": "men",
            "connections": {"pair": "/v1/pairs/1-3"},
        },
        {
            "id": 2,
            "name": "Kim Lee",
            "category": "men",
            "connections": {"pair": "/v1/pairs/2-4"},
        },
        {"id": 3, "name": "Otto Berg"},
        {"id": 4, "name": "Paul Roux"},
    )
    lineups = {
        1: ["Kim Lee", "Otto Berg", "North One", "North Two"],
        2: ["KIM LEE", "Paul Rous", "South One", "South Two"],
        3: ["Kim Lea", "New Partner", "North One", "North Two"],
        4: ["Kim Lee", "Other Partner", "South Two", "South Ome"],
        5: ["North Ona", "Far Away", "Never Met", None],
    }
    matches_df = make_df(
        spark,
        "bronze_matches",
        [match_row(match_id, lineup) for match_id, lineup in lineups.items()],
    )
    resolved_df = resolve_identities(
        matches_df, make_df(spark, "match_docs", []), players_df
    )
    identities = {
        (row.id, row.name): (row.person, row.method) for row in resolved_df.collect()
    }
    assert len(identities) == 19
    assert [
        identities[match_id, lineups[match_id][0]] for match_id in (1, 2, 3, 4)
    ] == [(f"player:{player_id}", "company") for player_id in (1, 2, 1, 2)]
    assert identities[1, "Otto Berg"] == ("player:3", "name") and identities[
        2, "Paul Rous"
    ] == ("player:4", "spelling")
    assert identities[4, "South Ome"] == identities[2, "South One"]
    assert identities[5, "North Ona"] != identities[1, "North One"]


def test_disambiguates_unregistered_players_by_cooccurrence_cluster(spark):
    north_lineups = [
        ["Kim Lee", partner, "Astrid", "Birger"]
        for partner in ("Otto", "Otto", "Nils", "Nils")
    ]
    south_lineups = [
        ["Kim Lee", "Paco", *opponents]
        for opponents in (("Ximo", "Ruy"), ("Luz", "Ruy"), ("Ines", "Teo"))
    ]
    isolated_lineups = [["Kim Lee", None, "Guest", "Visitor"]]
    matches_df = make_df(
        spark,
        "bronze_matches",
        [
            match_row(*id_and_lineup)
            for id_and_lineup in enumerate(
                north_lineups + south_lineups + isolated_lineups
            )
        ],
    )
    resolved_df = resolve_identities(
        matches_df, make_df(spark, "match_docs", []), make_player_docs_df(spark)
    )
    person_ids = [
        row.person
        for row in resolved_df.filter("name = 'Kim Lee'").orderBy("id").collect()
    ]
    assert person_ids == ["name:kim lee:0"] * 4 + ["name:kim lee:4"] * 3 + [
        "name:kim lee:0"
    ]
    assert_rows_equal(
        resolved_df.filter("method = 'outing'").select("id", "name"), [(7, "Kim Lee")]
    )


def test_identity_propagates_transitively_across_ten_matches(spark):
    players_df = make_player_docs_df(
        spark,
        {"id": 1, "name": "Kim Lee", "connections": {"pair": "/v1/pairs/1-3"}},
        {"id": 2, "name": "Kim Lee"},
        {"id": 3, "name": "aaa"},
    )
    lineups = [
        ["Kim Lee", letter * 3, next_letter * 3, None]
        for letter, next_letter in pairwise("abcdefghijk")
    ]
    matches_df = make_df(
        spark,
        "bronze_matches",
        [match_row(*id_and_lineup) for id_and_lineup in enumerate(lineups)],
    )
    resolved_df = resolve_identities(
        matches_df, make_df(spark, "match_docs", []), players_df
    )
    assert_rows_equal(
        resolved_df.filter("name = 'Kim Lee'").select("person", "method"),
        [("player:1", "company")] * 10,
    )


@pytest.mark.parametrize("listed_category", ["men", None])
def test_distinguishes_registered_and_unregistered_players_with_same_name(
    spark, listed_category
):
    men_rows = [
        match_row(match_id, ["Alex Diaz", "Otto", "Birger", "Paco"])
        for match_id in range(-2, 4)
    ]
    women_rows = [
        match_row(match_id, ["Alex Diaz", "Astrid", "Ines", "Luz"], category="women")
        for match_id in range(4, 8)
    ]
    mislabelled_rows = [
        match_row(8, ["Alex Diaz", "Otto", "Ximo", "Teo"], category="women")
    ]
    players_df = make_player_docs_df(
        spark, {"id": 1, "name": "Alex Diaz", "category": listed_category}
    )
    matches_df = make_df(
        spark, "bronze_matches", men_rows + women_rows + mislabelled_rows
    )
    resolved_df = resolve_identities(
        matches_df, make_df(spark, "match_docs", []), players_df
    ).filter("name = 'Alex Diaz'")
    registered = [("player:1", "name")]
    unregistered = [("name:alex diaz:4", "namesake")]
    assert (
        collect_rows(resolved_df.orderBy("id").select("person", "method"))
        == registered * 6 + unregistered * 4 + registered
    )


def test_every_lineup_name_resolves_to_one_person(spark, data_dir):
    expected = [
        (match["id"], int(column[5]), column[7:], match[column])
        for match in get_reference_rows(data_dir, "current_matches")
        for column in NAME_COLUMNS
        if match[column] is not None
    ]
    resolved_df = resolve_player_identities(spark, data_dir).filter(
        "person IS NOT NULL"
    )
    assert_rows_equal(resolved_df.select("id", "team", "side", "name"), expected)


def test_identity_resolution_accuracy_on_held_out_documents(spark, sample_dir):
    match_docs_df, players_df = read_datasets(
        spark, sample_dir, "match_docs", "player_docs"
    )
    held_out_df = match_docs_df.filter("pmod(hash(id), 2) = 0")
    lineup_expr = "flatten(array_compact(array(players.team_1, players.team_2)))"
    ground_truth_df = held_out_df.selectExpr("id AS match_id", f"inline({lineup_expr})")
    true_ids = {
        (row.match_id, row.name): row.id for row in ground_truth_df.collect() if row.id
    }
    resolved_df = resolve_identities(
        flatten_matches(held_out_df, created_at="fetched_at"),
        match_docs_df.filter("pmod(hash(id), 2) = 1"),
        players_df,
    )
    labelled_rows = [
        row for row in resolved_df.collect() if (row.id, row.name) in true_ids
    ]
    ambiguous_rows = [
        row for row in labelled_rows if row.method in ("company", "guess")
    ]
    for rows, min_accuracy in ((labelled_rows, 0.99), (ambiguous_rows, 0.9)):
        assert sum(
            row.player_id == true_ids[row.id, row.name] for row in rows
        ) >= min_accuracy * len(rows)
