"""Tests for token counts and subword sampling against Viterbi and brute-force references."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from holdshelf.llm.lattice import Lattice
from holdshelf.llm.pieces import decode_pieces, encode_pieces
from holdshelf.llm.queries import PIECE_MODEL, read_table, sampled_pieces, token_counts
from holdshelf.llm.token_counts import count_tokens, total_tokens
from holdshelf.llm.vocabularies import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.compare import values


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def spell(processor):
    """Return a function mapping a substring to its piece id or byte-fallback ids ([] if none)."""
    first_id = processor.piece_to_id("<0xFF>") + 1
    ids = {
        processor.id_to_piece(n).replace("▁", " "): [n]
        for n in range(first_id, len(processor))
    }

    def lookup_piece_ids(substring):
        if substring in ids or len(substring) > 1:
            return ids.get(substring, [])
        return [processor.piece_to_id(f"<0x{byte:02X}>") for byte in substring.encode()]

    return lookup_piece_ids


def test_lattice_shares_common_prefixes(piece_model):
    pretokens, _ = piece_model.pretokenize(pa.array(["then the then", "they"]))
    lattice = Lattice(piece_model, pretokens)
    assert lattice.nodes == len({"", " ", " t", " th", " the", " then", " they"})
    assert len(lattice.terminals) == 4 and len(set(lattice.terminals)) == 3


def test_token_counts_match_viterbi_over_full_text(table, piece_model, spell):
    def viterbi(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            candidates = (
                (best[start], spell(text[start:end])) for start in range(end)[-16:]
            )
            best.append(
                max(
                    (
                        round(score + piece_model.log_probability[ids].sum(), 9),
                        neg_count - len(ids),
                    )
                    for (score, neg_count), ids in candidates
                    if ids
                )
            )
        return best[-1]

    docs = table(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 400), "reinterpretations, reinterpreted"])
    )
    rows = count_tokens(docs, piece_model).collect()
    for row in rows:
        score, neg_count = viterbi(f" {row.text}" if row.text else "")
        assert (row.n_tokens, row.log_probability) == (-neg_count, pytest.approx(score))
    expected_totals = (len(rows), sum(row.n_tokens for row in rows))
    assert values(total_tokens(docs, piece_model), "*") == [expected_totals]


def test_token_counts_are_close_to_sentencepiece(spark, sample, processor):
    texts = values(read_table(spark, sample, "documents"), "text")
    counts = values(token_counts(spark, sample), "n_tokens")
    assert len(counts) == len(texts)
    assert sum(counts) == pytest.approx(
        sum(map(len, processor.encode(texts))), rel=0.08
    )


def test_sampled_segmentations_follow_expected_distribution(table, piece_model, spell):
    def iter_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if ids := spell(text[:end]):
                yield from ((*ids, *rest) for rest in iter_segmentations(text[end:]))

    num_samples, alpha = 20_000, 0.1
    scores = piece_model.log_probability
    weights = {
        ids: math.exp(alpha * scores[[*ids]].sum())
        for ids in iter_segmentations(" to then")
    }
    encoded = encode_pieces(
        table((n, "to then") for n in range(num_samples)), piece_model, alpha
    )
    observed = Counter(map(tuple, values(encoded, "piece_ids")))
    assert observed.keys() <= weights.keys()
    expected = num_samples * np.array([*weights.values()]) / sum(weights.values())
    chi_square = (([observed[ids] for ids in weights] - expected) ** 2 / expected).sum()
    assert chi_square < 1.6 * len(weights)


def test_sampling_depends_on_seed_and_id_but_not_on_other_rows(table, piece_model):
    def encode(rows, seed=0):
        encoded = encode_pieces(table(rows), piece_model, seed=seed)
        return dict(values(encoded, "doc_id", "piece_ids"))

    text = prose(1, 300)
    baseline = encode([(1, text), (None, text)])
    with_extra_rows = encode(
        [(0, prose(2, 50)), (None, text), (2, text), (3, None), (1, text)]
    )
    assert (baseline[1], baseline[None]) == (with_extra_rows[1], with_extra_rows[None])
    assert with_extra_rows[2] != baseline[1] != encode([(1, text)], seed=1)[1]


def test_encode_decode_round_trip(table, piece_model, processor):
    characters = "".join(
        map(chr, [*range(0xD800)[::7], *range(0xE000, 0x110000)[::4001]])
    )
    docs = table(
        enumerate([*EDGE_CASE_TEXTS, characters, "éré" * 90_000, prose(3, 450_000)])
    )
    encoded = encode_pieces(docs, piece_model, alpha=0.1)
    for row in encoded.withColumn(
        "back", decode_pieces(col("piece_ids"), piece_model)
    ).collect():
        assert row.back == row.text
        assert (
            row.piece_ids is row.text is None
            or processor.decode(row.piece_ids) == row.text
        )


def test_decode_skips_control_and_unknown_ids(table, piece_model, spell):
    ids = table([([1, -5, *spell(" the"), None, 10**9, 0, 2],)], "ids array<int>")
    assert values(ids, decode_pieces(col("ids"), piece_model)) == ["the"]


def test_encoding_is_lossless_on_sample(spark, sample):
    assert set(values(sampled_pieces(spark, sample), "lossless")) == {True}
