"""Test encoding and decoding against SentencePiece. Texts, invalid byte sequences and small models are synthetic."""

import hashlib
import os
import random
import struct
from itertools import product

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from fieldmetrics.llm import merges, queries, tokenization
from tests.llm.rows import TextGenerator, make_documents, table
from tests.support import get_physical_plan, values

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  Two  spaces,\ttabs\r\nand a tail" + " " * 37,
    "▁marks▁▁ <s> </s> <unk> <0x41> \0",
    "Größe 12345 naïve 农场的收成 🌽👩‍🌾 � \U0010ffff",
    "a" * 20_001,
    "-=" * 700 + "." * 333,
]


@pytest.fixture(scope="module")
def model(spark) -> bytes:
    return tokenization.read_model(
        spark, f"file://{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL}"
    )


def encode_protobuf(*fields: tuple[int, int | float | bytes]) -> bytes:
    """Serialise fields as a protobuf message. Tags, lengths and integers must fit in a single-byte varint."""
    message = b""
    for field_number, value in fields:
        if isinstance(value, bytes):
            message += bytes([field_number << 3 | 2, len(value)]) + value
        elif isinstance(value, float):
            message += bytes([field_number << 3 | 5]) + struct.pack("<f", value)
        else:
            message += bytes([field_number << 3, value])
    return message


def make_small_model(
    seed: int,
    adds_prefix: int = 1,
    trims_spaces: int = 1,
    kind: int = merges.BPE_MODEL_TYPE,
) -> bytes:
    """Build a random model over a, b and the space marker: many tied scores, two user-defined pieces, no byte fallback."""
    rng = random.Random(seed)
    candidates = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab▁", repeat=length)
    ]
    pieces = [
        ("<unk>", merges.UNKNOWN),
        ("<s>", merges.CONTROL),
        ("a|", merges.USER_DEFINED),
    ]
    pieces += [
        ("a|b", merges.USER_DEFINED),
        ("ac", merges.NORMAL),
        ("ba|", merges.NORMAL),
    ]
    pieces += [
        (text, merges.NORMAL)
        for text in candidates
        if len(text) == 1 or rng.random() < 0.6
    ]
    entries = [
        encode_protobuf((1, text.encode()), (2, float(-rng.randrange(6))), (3, kind))
        for text, kind in pieces
    ]
    return encode_protobuf(
        *((merges.PIECES, entry) for entry in entries),
        (merges.TRAINER, encode_protobuf((merges.MODEL_TYPE, kind))),
        (
            merges.NORMALISER,
            encode_protobuf(
                (merges.ADDS_PREFIX, adds_prefix), (merges.TRIMS_SPACES, trims_spaces)
            ),
        ),
    )


def assert_matches_sentencepiece(spark, model: bytes, texts: list) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    result_df = tokenization.round_trip(
        make_documents(spark, texts), model, check="none"
    ).orderBy("doc_id")
    expected = [processor.encode(text or "") for text in texts]
    assert values(result_df, "tokens.ids", "tokens.decoded") == [
        (ids, processor.decode(ids)) for ids in expected
    ]


def decode_to_texts(spark, model: bytes, id_sequences: list) -> list[str]:
    df = table(spark, "doc_id bigint, ids array<int>", enumerate(id_sequences))
    return values(tokenization.decode_ids(df, model).orderBy("doc_id"), "text")


def test_edge_case_random_duplicate_and_long_texts_match_sentencepiece(spark, model):
    rng = random.Random(1)
    pieces = merges.BpeVocabulary(model).pieces
    random_texts = [
        "".join(rng.choices(pieces, k=40)).replace("▁", " ") for _ in range(300)
    ]
    assert_matches_sentencepiece(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            TextGenerator(1).text(500_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert_matches_sentencepiece(spark, model, [None, ""])
    assert_matches_sentencepiece(spark, model, [])


@pytest.mark.parametrize(
    ("adds_prefix", "trims_spaces"), list(product([0, 1], repeat=2))
)
def test_handles_tied_scores_user_defined_pieces_and_unknown_characters(
    spark, adds_prefix, trims_spaces
):
    rng = random.Random(2)
    model = make_small_model(2 * adds_prefix + trims_spaces, adds_prefix, trims_spaces)
    texts = [
        "".join(rng.choices("ab c|é", [6, 6, 3, 1, 1, 1], k=rng.randrange(40)))
        for _ in range(400)
    ]
    assert_matches_sentencepiece(spark, model, texts)
    processor = SentencePieceProcessor(model_proto=model)
    id_sequences = [rng.choices(range(12), k=rng.randrange(6)) for _ in range(400)]
    assert decode_to_texts(spark, model, id_sequences) == [
        processor.decode(ids) for ids in id_sequences
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(3)
    processor = SentencePieceProcessor(model_proto=model)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        28705,
        272,
        *(3 + byte for byte in " €🌽".encode()),
        3 + 0xED,
        3 + 0xA0,
    ]
    id_sequences = [
        rng.choices(edge_case_ids, k=rng.randrange(8)) for _ in range(2_000)
    ]
    assert decode_to_texts(spark, model, id_sequences) == [
        processor.decode(ids) for ids in id_sequences
    ]
    assert decode_to_texts(spark, model, [None, [None], [-1], [32_000]]) == [
        "",
        *[processor.decode([0])] * 3,
    ]


def test_encoding_replaces_invalid_utf8_and_preserves_columns(spark, model):
    df = make_documents(spark, ["x"]).selectExpr(
        "*", "string(X'61FFE28220F0') AS broken", "'old' AS ids"
    )
    encoded_df = tokenization.encode_texts(df, model, "broken", check="texts")
    assert encoded_df.columns == df.columns and "Exchange" not in get_physical_plan(
        encoded_df
    )
    assert values(encoded_df, "ids") == [
        SentencePieceProcessor(model_proto=model).encode("a��� �")
    ]


def test_small_chunk_and_cache_sizes_do_not_affect_output(spark, model, monkeypatch):
    monkeypatch.setattr(tokenization, "_CHUNK_BYTES", 300)
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 20_000)
    generator = TextGenerator(2)
    assert_matches_sentencepiece(
        spark, model, [generator.text(length) for length in range(120)]
    )


def test_sentencepiece_mismatch_fails_the_job(spark, model, monkeypatch):
    monkeypatch.setattr(tokenization, "_AS_GIVEN", b"")
    with pytest.raises(PythonException, match="TokenizerMismatchError"):
        tokenization.encode_texts(
            make_documents(spark, ["Maize, cassava"]), model
        ).collect()


def test_rejects_non_bpe_models(spark):
    with pytest.raises(ValueError, match="merge"):
        tokenization.encode_texts(
            make_documents(spark, []), make_small_model(0, kind=1)
        )


def test_sample_document_digests_match_sentencepiece(spark, small_folder, model):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, small_folder, "documents"), "doc_id", "text"
    ):
        ids = processor.encode(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(processor.decode(ids)),
            )
        )
    digests_df = queries.piece_digests(spark, small_folder)
    assert get_physical_plan(digests_df).count("over_batches(") == 1
    assert sorted(values(digests_df)) == sorted(expected)
