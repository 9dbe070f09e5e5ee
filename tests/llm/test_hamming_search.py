import math

import numpy as np
import pytest

from tests.llm.corpora import collect_sorted_rows, values, with_conflicting_columns
from tests.support import create_df
from tickerloom.llm import queries
from tickerloom.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binarize_vector,
)

SCHEMA = "vec_id long, code binary"


def brute_force(
    items: list[tuple[int, bytes]], query_items: list[tuple[int, bytes]], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query_code in query_items:
        candidates = [
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), i)
            for i, code in items
            if i != query_id
        ]
        neighbors += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize("width, block_size", [(1, 1000), (8, 100), (33, 1000)])
def test_search_matches_brute_force(spark, width, block_size):
    rng = np.random.default_rng(width)
    codes = [rng.bytes(width) for _ in range(400)]
    codes += [codes[0]] * 100 + [codes[1][:-1] + rng.bytes(1) for _ in range(100)]
    items = list(enumerate(codes))
    result_df = find_nearest_codes(
        create_df(spark, items, SCHEMA),
        create_df(spark, items[::7], SCHEMA),
        10,
        block_size=block_size,
    )
    assert sorted(result_df.collect()) == brute_force(items, items[::7], 10)


def test_search_stops_once_radius_covers_nearest_neighbor(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 1 << 16, (5000, 4), np.uint16)
    index, radii = MultiIndex(codes), []
    original_look_up = index._look_up
    monkeypatch.setattr(
        index,
        "_look_up",
        lambda *args: radii.append(args[-1]) or original_look_up(*args),
    )
    distances, rows = index.nearest(codes[[17]] ^ np.array([3, 1, 1, 1], np.uint16), 1)
    assert (distances.item(), rows.item(), radii) == (5, 17, [0, 0, 0, 0, 1, 1])


def test_binarize_vector_packs_sign_bits(spark):
    vectors = [[1.0, -1.0, 0.0, None, math.nan, 2.0], [1.0] * 9, [], None]
    vectors_df = create_df(
        spark, list(enumerate(vectors)), "vec_id long, v array<float>"
    )
    assert values(vectors_df.withColumn("code", binarize_vector("v")), "code") == [
        b"\x84",
        b"\xff\x80",
        b"",
        None,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\x03"),
        (2, b"\xff"),
        (3, None),
        (4, b""),
        (None, b"\x00"),
        (5, b"ab"),
    ]
    codes_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    assert sorted(find_nearest_codes(codes_df, codes_df).collect()) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
    ]
    self_matches_df = find_nearest_codes(codes_df, codes_df, k=1, skip_own_id=False)
    assert sorted(self_matches_df.collect()) == [
        (1, 1, 1, 0),
        (2, 1, 2, 0),
        (5, 1, 5, 0),
    ]


def test_handles_empty_input(spark):
    codes_df = create_df(spark, [(1, b"a")], SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    assert (
        find_nearest_codes(codes_df, empty_df).collect()
        == find_nearest_codes(empty_df, codes_df).collect()
        == []
    )


def test_query_has_full_recall(spark, delivered_dir):
    vectors = collect_sorted_rows(
        queries.load_table(spark, delivered_dir, "embeddings")
    )
    items = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in vectors
    ]
    query_items = [item for item in items if item[0] % 20 == 0]
    assert sorted(
        queries.hamming_search(spark, delivered_dir).collect()
    ) == brute_force(items, query_items, 10)
