"""Test token ids against the SentencePiece library and a brute-force search, and verify lossless round trips."""

import random
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokens import decode_tokens, encode_texts, load_codec
from tallyhouse.llm.viterbi import PieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

# Protocol buffer fields that, appended to a model file, override its type or enable extra whitespace removal.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING_SPACES = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


def test_token_ids_match_sentencepiece_on_sample_documents(
    spark, sample_dir, codec, library
):
    encoded = (
        encode_texts(read_table(spark, sample_dir, "documents"), codec, keep=["text"])
        .toArrow()
        .to_pydict()
    )
    assert encoded["token_ids"] == library.encode(encoded["text"])
    assert encoded["n_tokens"] == list(map(len, encoded["token_ids"])) and all(
        encoded["round_trips"]
    )


def test_token_ids_match_sentencepiece_on_edge_case_texts(codec, library):
    rng = random.Random(0)
    pieces = library.id_to_piece(list(range(len(library))))
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "x▁y",
        "日本語のテキスト",
        "<s></s><0x41>",
        "a" * 5000,
    ]
    texts += ["".join(rng.choices(pieces, k=20)) for _ in range(1000)]
    # All space-only pieces have the same score, so runs of spaces exercise tie-breaking.
    texts += [char * count + "a" for char in " -=e" for count in range(70)]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert codec.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_model_finds_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = [
        "?",
        "a",
        "b",
        *rng.sample(
            ["".join(p) for n in (2, 3, 4) for p in product("ab", repeat=n)], 14
        ),
    ]
    scores = [-rng.uniform(1, 6) for _ in pieces]
    codec = PieceCodec(
        PieceModel(
            pieces, scores, [UNKNOWN] + [NORMAL] * 16, is_bpe=False, adds_prefix=False
        )
    )

    def list_segmentations(text: str) -> list[list[int]]:
        prefix_ids = [n for n, piece in enumerate(pieces) if text.startswith(piece)]
        return (
            [
                [n, *rest]
                for n in prefix_ids
                for rest in list_segmentations(text[len(pieces[n]) :])
            ]
            if text
            else [[]]
        )

    def score(ids: list[int]) -> float:
        return sum(scores[n] for n in ids)

    texts = ["".join(rng.choices("ab", k=rng.randint(1, 11))) for _ in range(200)]
    encoded = codec.encode(pa.array(texts))
    assert codec.decode(encoded).to_pylist() == texts
    assert list(map(score, encoded.to_pylist())) == pytest.approx(
        [max(map(score, list_segmentations(t))) for t in texts]
    )
    assert codec.encode(pa.array(["axyzb", "é", "é"])).to_pylist() == [
        [1, 0, 2],
        [0],
        [0],
    ]


def test_parsed_unigram_model_matches_sentencepiece(model_file):
    model_bytes = model_file.read_bytes() + AS_UNIGRAM
    words = ["internationalization", "tokenizer", "naïveté", "x😀"]
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(words)
    assert (
        PieceCodec(PieceModel.parse(model_bytes)).encode(pa.array(words)).to_pylist()
        == expected
    )


def test_rejects_model_with_text_normalisation(model_file):
    with pytest.raises(ValueError, match="normalises"):
        PieceModel.parse(model_file.read_bytes() + SQUEEZING_SPACES)


def test_dataframe_round_trip_is_lossless(spark, model_file):
    codec = load_codec(spark, model_file.as_uri())
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", input_rows), "token_ids"
    )
    encoded_df = with_conflicting_columns(
        encode_texts(df, codec, keep=["doc_id", "token_ids"]), "text"
    )
    assert_same_rows(
        decode_tokens(encoded_df, codec),
        [(doc_id, text or "") for doc_id, text in input_rows],
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, codec):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 264, 264, 2], "a a"),
        ([264, None, -1, 32_000], "a" + " ⁇ " * 3),
        ([258], "�"),
    ]
    df = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        [(n, ids) for n, (ids, _) in enumerate(cases)],
    )
    assert_same_rows(
        decode_tokens(df, codec), [(n, text) for n, (_, text) in enumerate(cases)]
    )
