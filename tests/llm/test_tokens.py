"""Piece encoding against the library that the vocabulary is made for, and token counts of sections."""

import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from sentencepiece import sentencepiece_model_pb2

from panelreach.llm.pieces import MODEL, PieceCoder, encode_pieces, tokenizer_file
from panelreach.llm.token_counts import FIRST, MOST, PATTERN, RANKS, SHARE, _encoder, attribute, section_tokens

ODD = [None, "", " ", "  a  b ", "日本語 and\n\ttabs 🙂", "aaaaaaaaaaaaaaaa", "é" * 5000, "x" * 3000, "a\n\n\nb\n", "\n", "1234567!!!"]


def test_pieces_are_those_of_the_library(spark, sf0001):
    own = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(MODEL))
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = encode_pieces(docs, tokenizer_file(MODEL)).collect()
    assert len(got) == len(texts) and all(r.round_trip for r in got)
    assert all(r.pieces == own.encode(texts[r.doc_id] or "") for r in got)


def unigram_model(texts, fallback, over_words, seed):
    """A made-up vocabulary for the test: random stretches of texts, with scores that single precision adds up exactly."""
    choice, model = random.Random(seed), sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, fallback
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = model.SentencePiece
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for byte in range(256 if fallback else 0):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    stretches = set()
    for text in texts:
        text = "▁" + text.replace(" ", "▁")
        for _ in range(50):
            at = choice.randrange(len(text))
            stretches.add(text[at : at + choice.randint(1, 6)])
    for piece in sorted(x for x in stretches if over_words or "▁" not in x[1:]):
        model.pieces.add(piece=piece, score=-choice.randint(128, 640) / 64, type=kinds.NORMAL)
    return model.SerializeToString()


@pytest.mark.parametrize("fallback", [False, True])
@pytest.mark.parametrize("over_words", [False, True])
def test_unigram_pieces_are_those_of_the_library(spark, sf0001, fallback, over_words):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) BETWEEN 1 AND 5000").collect()]
    for seed in range(3):
        model = unigram_model(texts[seed::3], fallback, over_words, seed)
        library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model)
        for text in [*texts, *filter(None, ODD), "日本語€€ x€", "€"]:
            assert own.encode(text) == library.encode(text), text[:80]
            assert own.decode(own.encode(text)) == text or not fallback


def test_lines_add_up_to_the_document(spark):
    ranks = tokenizer_file(RANKS)
    encoder = _encoder(ranks)[0]
    assert isinstance(encoder, tiktoken.Encoding) and encoder._pat_str == PATTERN
    docs = spark.createDataFrame([*enumerate(ODD), (None, "a b")], "doc_id long, text string")
    for rule in (FIRST, MOST, SHARE):
        total, lines = {}, {}
        for r in section_tokens(docs, ranks, rule).collect():
            total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
            lines[r.doc_id] = lines.get(r.doc_id, 0) + 1
        assert total == pytest.approx({k: len(encoder.encode_ordinary(t)) for k, t in [*enumerate(ODD), (None, "a b")] if t})
        assert lines[8] == 4 and lines[9] == 1


def test_given_sections(spark):
    kind = "doc_id long, text string, sections array<struct<section:string,start:int,end:int>>"
    docs = spark.createDataFrame([(1, "ééé the title and the body", [("body", 14, 99), ("title", 0, 13)]), (2, "no sections", [])], kind)
    encoder = _encoder(tokenizer_file(RANKS))[0]
    got = {r.section: r.n_tokens for r in section_tokens(docs, tokenizer_file(RANKS)).collect()}
    assert got["title"] == len(encoder.encode_ordinary("ééé the title")) and set(got) == {"title", "body"}


def test_rules_against_counting_bytes():
    rng = random.Random(4)
    for _ in range(200):
        tokens = np.cumsum([rng.randint(1, 5) for _ in range(rng.randint(1, 12))])
        edges = sorted(rng.sample(range(int(tokens[-1]) + 1), min(int(tokens[-1]) + 1, 4)))
        starts, ends = np.array(edges[:-1:1]), np.array(edges[1:])
        want = {rule: [0.0] * len(starts) for rule in (FIRST, MOST, SHARE)}
        for a, b in zip([0, *tokens[:-1]], tokens, strict=True):
            parts = [len(set(range(a, b)) & set(range(s, e))) for s, e in zip(starts, ends, strict=True)]
            for k, (s, e) in enumerate(zip(starts, ends, strict=True)):
                want[FIRST][k] += s <= a < e
                want[SHARE][k] += parts[k] / (b - a)
                want[MOST][k] += parts[k] > 0 and k == parts.index(max(parts))
        for rule, counts in want.items():
            assert attribute(tokens, starts, ends, rule) == pytest.approx(counts), rule
