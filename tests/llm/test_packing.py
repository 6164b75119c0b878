"""Test token ids against the reference tokenizer, bin-packing bounds, and the round trip through packed sequences."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fulmen.llm.packing import assemble_sequences, pack_pieces
from fulmen.llm.packing_plan import build_linear_groups, plan_sequences
from fulmen.llm.queries import VOCABULARY_FILE, packed_sequences
from fulmen.llm.tokens import (
    TOKEN_ID_DTYPE,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import documents, prose
from tests.samples import frame, rows_of


def reference_token_ids(
    texts: list[str | None], vocabulary: str = VOCABULARY_FILE
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(vocabulary)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], TOKEN_ID_DTYPE) for encoding in encodings]


def test_linear_groups_have_equal_cardinality_and_round_sizes_up():
    groups = build_linear_groups({9: 1, 8: 4, 5: 2, 4: 2}, groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (5, 1)],
        5: [(5, 1), (4, 2)],
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_assigns_every_piece_once_within_capacity(histogram, n_groups):
    assigned = Counter()
    for pattern in plan_sequences(histogram, 60, n_groups, small=10):
        assert 0 < pattern.filled <= 60 and pattern.count > 0
        for length, n_pieces in pattern.runs:
            assigned[length] += n_pieces * pattern.count
    assert assigned == histogram


def brute_force_min_sequences(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of sequences needed, by trying every piece in every sequence."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def test_small_inputs_pack_within_one_sequence_of_optimal():
    rng = np.random.default_rng(0)
    gap_counts = Counter()
    for lengths in rng.integers(2, 20, (200, 10)).tolist():
        n_sequences = sum(
            pattern.count
            for pattern in plan_sequences(Counter(lengths), 30, groups=10, small=7)
        )
        gap_counts[n_sequences - brute_force_min_sequences(lengths, 30)] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 180


@given(st.lists(st.integers(1, 60)))
def test_batched_packing_matches_best_fit_decreasing(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        loads.append(0)
        loads[loads.index(max(load for load in loads if load + length <= 60))] += length
    patterns = plan_sequences(Counter(lengths), 60, groups=1, small=60)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.count)
    ) == sorted(filter(None, loads))


def test_configuration_packing_beats_best_fit_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    n_sequences = [
        sum(pattern.count for pattern in plan_sequences(histogram, 100, 5, small))
        for small in (10, 100)
    ]
    assert n_sequences == [900, 1100]


@pytest.mark.parametrize("vocabulary", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(spark, vocabulary):
    parts = ["a", " ", "\n", "é", "\xa0", "'s", "1", ".", "<|endoftext|>"]
    texts = [None, "", *map("".join, itertools.product(parts, repeat=4))]
    pieces = tokenize_into_pieces(
        documents(spark, list(enumerate(texts))),
        resolve_tokenizer_path(vocabulary),
        1024,
        2,
    )
    assert rows_of(pieces, "doc_id", "ids") == list(
        enumerate(map(bytes, reference_token_ids(texts, vocabulary)))
    )


def test_edge_case_documents_round_trip_through_sequences(spark, many_tasks):
    rows = [(n, prose(n, n % 40)) for n in range(300)] + [
        (300 + n, " a" * n) for n in (62, 63, 64, 127)
    ]
    rows += [(None, "no id"), (500, None), (501, prose(501, 30_000)), rows[7]]
    packed = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(VOCABULARY_FILE), 64, 2
        ),
        64,
    )
    actual = Counter()
    for sequence in assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        assert len(ids) == sum(sequence.lengths) <= 64
        actual.update(
            zip(
                sequence.doc_ids, map(bytes, np.split(ids, np.cumsum(sequence.lengths)))
            )
        )
    assert actual == Counter(
        (doc_id, bytes(piece))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
        for piece in np.split(ids, range(len(ids) % 64 or 64, len(ids), 64))
    )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 65), (2, 0, None), (3, 0, 5)],
            ),
            64,
        )


def test_job_packs_sample_contiguously_and_near_lower_bound(
    spark, sample_dir, corpus_database
):
    ids = reference_token_ids(
        [
            text
            for (text,) in corpus_database.sql(
                "SELECT text FROM documents ORDER BY doc_id"
            ).fetchall()
        ]
    )
    pieces = (
        packed_sequences(spark, sample_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert pieces.groupby("doc_id").length.sum().tolist() == list(map(len, ids))
    assert all(
        zlib.crc32(ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in pieces.itertuples()
    )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() <= 1024
    assert pieces.sequence_id.nunique() <= 1.01 * math.ceil(pieces.length.sum() / 1024)
