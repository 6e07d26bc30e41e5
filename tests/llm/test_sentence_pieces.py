import os
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import assert_rows_equal, get_physical_plan
from tieout.llm.prefix_table import PrefixTable
from tieout.llm.queries import PIECE_MODEL, piece_model
from tieout.llm.sentence_pieces import decode, encode, load_sentencepiece_model


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def reference_bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while candidates := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        i = max(candidates, key=lambda i: (scores[symbols[i] + symbols[i + 1]], -i))
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_reference_bpe_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    pieces = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abc", repeat=length)
    ]
    scores = {piece: float(rng.randrange(4)) for piece in pieces if rng.random() < 0.5}
    prefix_table = PrefixTable(scores)
    for text in (
        "".join(rng.choices("aabbc?", k=rng.randrange(40))) for _ in range(200)
    ):
        assert prefix_table.split(text) == reference_bpe_merge(text, scores)


def test_token_ids_and_decoded_text_match_sentencepiece(table, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = [
        None,
        "",
        "",
        "▁",
        "a▁ b",
        "<s></s><unk><0x41>",
        "\x00\t\r\n",
        "𝔘 😀 \U0010ffff \ufffd e\u0301",
    ]
    texts += [" " * n + "x" + " " * n for n in range(40)] + [
        "=" * 999,
        "ab" * 40_000,
        generate_text(1, 150_000),
    ]
    texts += [
        "".join(rng.choices(pieces, k=40)).replace("▁", rng.choice(["", " ", "  "]))
        for _ in range(3000)
    ]
    docs = table(enumerate(texts), DOCS_SCHEMA).withColumn("ids", lit("own"))
    encoded = encode(docs, piece_model(), add_eos=True, decoded_col="decoded")
    expected_ids = library.encode([text or "" for text in texts], add_eos=True)
    assert_rows_equal(
        encoded.drop("text"),
        [(i, ids, library.decode(ids)) for i, ids in enumerate(expected_ids)],
    )
    assert (
        "Exchange" not in get_physical_plan(encoded)
        and get_physical_plan(encoded).count("ArrowEvalPython") == 1
    )


def test_encoding_invalid_utf8_matches_sentencepiece(table, library):
    # Synthetic test data with deliberately invalid UTF-8.
    raw = [b"a\xe2\x82 b", b"\xff\xfe", b"\xed\xa0\x80x"]
    docs = table(zip(raw), "raw binary").select(col("raw").cast("string").alias("text"))
    expected = [(library.encode(text, add_bos=True),) for text in raw]
    assert_rows_equal(encode(docs, piece_model(), add_bos=True).select("ids"), expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(table, library):
    rng = random.Random(2)
    edge_case_ids = [
        0,
        1,
        2,
        3 + 0x20,
        3 + 0xC3,
        3 + 0xA9,
        3 + 0xE2,
        3 + 0x96,
        3 + 0x81,
        259,
        272,
        262,
        library["▁"],
    ]
    valid = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(2000)]
    invalid = [None, [5, None], [-1], [32_000]]
    decoded = decode(table(zip(valid + invalid), "ids array<int>"), piece_model())
    assert_rows_equal(
        decoded,
        [(ids, library.decode(ids) or "") for ids in valid]
        + [(ids, None) for ids in invalid],
    )


def test_handles_empty_input_and_rejects_non_bpe_model(table, library, tmp_path: Path):
    assert encode(table([], DOCS_SCHEMA), piece_model()).collect() == []
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        load_sentencepiece_model(str(tmp_path / "other.model"))
