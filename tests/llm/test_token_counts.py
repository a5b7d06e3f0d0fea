import os
import struct

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from spendrisk.llm import queries
from spendrisk.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents, make_documents
from tests.support import assert_same_rows

TIE_PRONE_SCORES = st.dictionaries(
    st.text("ab▁\n", min_size=1, max_size=3), st.integers(-3, -1).map(float), min_size=1
)


def build_unigram_model(scores, byte_fallback):
    """Serialize the given pieces as a SentencePiece model in protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(text, score, normal_type) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, byte_type)
        for value in range(256 * byte_fallback)
    ]
    return b"".join(pieces) + encode_field(2, b"\x98\x02" + bytes([byte_fallback]))


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of piece_bpe_32k.model.")
    return UnigramVocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def reference_token_counter(vocabulary):
    """Return a token counter that runs full tokenization with the ``tokenizers`` library."""
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
        if vocabulary.byte_fallback
        else []
    )
    model = Unigram(
        [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )
    normalise = (
        SentencePieceProcessor(model_proto=vocabulary.normaliser).normalize
        if vocabulary.normaliser
        else str
    )
    return lambda text: len(model.tokenize(normalise(text or "")))


@settings(max_examples=500, deadline=None)
@given(
    scores=TIE_PRONE_SCORES,
    byte_fallback=st.booleans(),
    text=st.text("ab▁\né😀", max_size=25),
)
def test_counts_match_reference_tokenizer_with_tied_scores(scores, byte_fallback, text):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert vocabulary.counter()(text) == reference_token_counter(vocabulary)(text)


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert UnigramVocabulary(scores).counter()("abcd") == 3


@settings(max_examples=300, deadline=None)
@given(
    scores=TIE_PRONE_SCORES,
    byte_fallback=st.booleans(),
    text=st.text("ab \né😀", max_size=25),
)
def test_counts_match_sentencepiece(tmp_path_factory, scores, byte_fallback, text):
    model_file = tmp_path_factory.getbasetemp() / "unigram.model"
    model_file.write_bytes(build_unigram_model(scores, byte_fallback))
    tokens = SentencePieceProcessor(model_file=str(model_file)).encode(text)
    assert UnigramVocabulary.from_sentencepiece(str(model_file)).counter()(text) == len(
        tokens
    )


def test_query_matches_reference_tokenizer(spark, vocabulary, small_dir):
    reference_count = reference_token_counter(vocabulary)
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert_same_rows(
        queries.token_counts(spark, small_dir),
        [(row["doc_id"], reference_count(row["text"])) for row in rows],
    )


def test_handles_edge_case_rows(spark, vocabulary):
    reference_count = reference_token_counter(vocabulary)
    assert_same_rows(
        count_tokens(make_edge_case_documents(spark), vocabulary),
        [(row[0], reference_count(row[1])) for row in EDGE_CASE_ROWS],
    )
    assert count_tokens(make_documents(spark, []), vocabulary).isEmpty()
