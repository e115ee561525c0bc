"""Test that multi-hop shuffles, as used for very large corpora, do not change results. All texts are synthetic."""

import random
from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest

from matchflow.llm import messages
from matchflow.llm.datasets import BYTE_BPE_FILE, resolve_tokenizer_path
from matchflow.llm.messages import RUN_DTYPE, ShuffleRoute
from matchflow.llm.phrase_counts import frequent_phrases
from matchflow.llm.substrings import remove_repeated_passages
from matchflow.llm.token_counts import count_tokens
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

OPERATORS = {
    "tokens": lambda docs_df, **options: count_tokens(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), **options
    ),
    "phrases": partial(frequent_phrases, least_count=3, passes=1),
    "passages": remove_repeated_passages,
}


def test_shuffle_route_limits_fan_in_and_fan_out(monkeypatch):
    assert [
        ShuffleRoute.among(count).hops for count in (1, 4096, 4097, 25_000_000)
    ] == [1, 1, 2, 3]
    monkeypatch.setattr(messages, "_MOST_FAN_OUT", 5)
    route = ShuffleRoute.among(110)
    runs = np.array(
        [(*endpoints, 1) for endpoints in product(range(110), repeat=2)], RUN_DTYPE
    )
    nodes_by_hop = [
        runs["block"],
        *(route.stops(runs, "bucket", hop) for hop in (1, 2, 3)),
    ]
    assert route == (3, 5) and (nodes_by_hop[-1] == runs["bucket"]).all()
    for senders, receivers in pairwise(nodes_by_hop):
        assert all(
            np.bincount(nodes).max() <= 5
            for nodes in np.unique([senders, receivers], axis=1)
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_three_hop_shuffle_matches_single_block_result(spark, monkeypatch, name):
    rng = random.Random(33)
    passage = generate_words(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(rng, 50) + passage * (i % 4 == 0))
            for i in range(80)
        ),
    ]
    docs_df = make_df(spark, "doc_id long, text string, lang string", enumerate(texts))
    expected = collect_rows(OPERATORS[name](docs_df))
    monkeypatch.setattr(messages, "_MOST_FAN_OUT", 3)
    assert_rows_equal(OPERATORS[name](docs_df, block_bytes=2000), expected)
