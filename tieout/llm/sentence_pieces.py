"""Encode text to SentencePiece BPE token ids and decode it back, matching the SentencePiece library's output.

The library is only used to parse the model file; tokenization is done by `prefix_table`. No shuffle is required.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tieout.functions.columns import col
from tieout.llm.memo import MemoCache
from tieout.llm.prefix_table import PrefixTable
from tieout.llm.text import to_list_array, map_texts

SPACE_MARK = "▁"
# Maximum number of words or ids per text held as Python objects at once.
WORD_BATCH_SIZE = 100_000

_INVALID_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE vocabulary with byte fallback. Pieces use plain spaces in place of `SPACE_MARK`."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    """The decoded bytes of each id; empty for control ids."""
    adds_space: bool
    bos_id: int
    eos_id: int


def load_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load a local `.model` file. Reject unsupported models, such as those that normalize text or reserve pieces."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    types = ModelProto.SentencePiece
    unsupported = {
        "is not of the BPE type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or proto.denormalizer_spec.precompiled_charsmap,
        "removes white space": normalizer.remove_extra_whitespaces,
        "does not mark the start of words": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "reserves pieces": any(
            entry.type in (types.USER_DEFINED, types.UNUSED) for entry in proto.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"The model {path} {' and '.join(reasons)}")

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = []
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == types.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], scores[piece] = token_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == types.BYTE:
            surfaces.append(bytes([int(entry.piece.strip("<>"), 16)]))
            byte_ids[surfaces[-1][0]] = token_id
        else:
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == types.UNKNOWN else b""
            )
    return SentencePieceModel(
        ids,
        scores,
        byte_ids,
        surfaces,
        normalizer.add_dummy_prefix,
        trainer.bos_id,
        trainer.eos_id,
    )


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    add_bos: bool = False,
    add_eos: bool = False,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Tokenize each text without truncation and add its token ids to `docs` as `ids_col`.

    Null or empty text yields only the requested BOS and EOS ids. Invalid UTF-8 bytes are treated as U+FFFD.
    If `decoded_col` is set, the ids are also decoded in the same pass to show the text a model would be trained on.
    """
    codec = _Codec(model)
    prefix = array("i", [model.bos_id] * add_bos).tobytes()
    suffix = array("i", [model.eos_id] * add_eos).tobytes()

    def encode_batch(texts: list[bytes]) -> pa.Array:
        ids = [
            np.frombuffer(prefix + codec.encode(text) + suffix, np.int32)
            for text in texts
        ]
        decoded = pa.array(
            [codec.decode(token_ids) if decoded_col else None for token_ids in ids],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [to_list_array(ids, np.int32), decoded], ["ids", "decoded"]
        )

    result = map_texts(encode_batch, col(text_col), "ids array<int>, decoded string")
    return docs.withColumns(
        {ids_col: result["ids"]}
        | ({decoded_col: result["decoded"]} if decoded_col else {})
    )


def decode(
    docs: DataFrame,
    model: SentencePieceModel,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each array of token ids and add the text to `docs` as `text_col`.

    Control ids produce no text. The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    codec = _Codec(model)

    def decode_ids(ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        token_ids = ids.to_numpy()
        return (
            codec.decode(token_ids)
            if np.all((token_ids >= 0) & (token_ids < len(model.surfaces)))
            else None
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array([decode_ids(ids.values) for ids in id_lists], pa.string())

    return docs.withColumn(
        text_col, arrow_udf(decode_batch, "string")(col(ids_col).cast("array<bigint>"))
    )


class _Codec:
    """Encoder and decoder for a model. Lookup structures are built lazily in each task."""

    def __init__(self, model: SentencePieceModel):
        self.model = model

    def encode(self, raw: bytes) -> bytes:
        """Encode a text to token ids, packed as 32-bit integers."""
        text = " " * (self.model.adds_space and bool(raw)) + _decode_utf8(raw).replace(
            SPACE_MARK, " "
        )
        return b"".join(
            b"".join(map(self._ids_of.__getitem__, words))
            for words in self._words(text)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` to text. Bytes separated by a control id are not combined into one character."""
        is_control = self._is_control[ids]
        segments = np.split(ids, np.flatnonzero(is_control))
        text = "".join(_decode_utf8(self._spell(segment)) for segment in segments)
        starts_with_piece = bool(text) and ids[np.argmin(is_control)] in self._piece_ids
        return (
            text.removeprefix(" ")
            if self.model.adds_space and starts_with_piece
            else text
        )

    def _spell(self, ids: np.ndarray) -> bytes:
        batches = (
            ids[start : start + WORD_BATCH_SIZE]
            for start in range(0, len(ids), WORD_BATCH_SIZE)
        )
        return b"".join(b"".join(self._surfaces[batch].tolist()) for batch in batches)

    def _words(self, text: str) -> Iterator[list[str]]:
        """Pre-tokenize into bounded batches of words. No piece spans two words, so encodings can be cached per word."""
        if len(text) <= WORD_BATCH_SIZE:
            yield self._word.findall(text)
            return
        matches = self._word.finditer(text)
        while words := [match.group() for match in islice(matches, WORD_BATCH_SIZE)]:
            yield words

    @cached_property
    def _word(self) -> re.Pattern:
        """Word pattern: leading spaces, then a run of characters that co-occur in pieces, directly or transitively."""
        stripped_pieces = [piece.lstrip(" ") for piece in self.model.ids]
        if any(" " in piece for piece in stripped_pieces):
            return re.compile("(?s).+")
        group_by_char: dict[str, set[str]] = {}
        for piece in stripped_pieces:
            if len(piece) > 1 and not group_by_char.get(piece[0], set()).issuperset(
                piece
            ):
                group = set(piece).union(
                    *(group_by_char.get(char, ()) for char in piece)
                )
                group_by_char.update(dict.fromkeys(group, group))
        char_groups = sorted(
            {"".join(sorted(group)) for group in group_by_char.values()},
            key=len,
            reverse=True,
        )
        return re.compile(
            f" *+(?:{''.join(f'[{re.escape(group)}]+|' for group in char_groups)}[^ ])| +"
        )

    @cached_property
    def _ids_of(self) -> MemoCache:
        table = PrefixTable(self.model.scores)
        ids = self.model.ids
        byte_ids = self.model.byte_ids

        def encode_word(word: str) -> bytes:
            token_ids = array("i")
            for token in table.split(word):
                if token in ids:
                    token_ids.append(ids[token])
                else:
                    token_ids.extend(byte_ids[byte] for byte in token.encode())
            return token_ids.tobytes()

        return MemoCache(encode_word)

    @cached_property
    def _surfaces(self) -> np.ndarray:
        return np.array(self.model.surfaces, object)

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array([not surface for surface in self.model.surfaces])

    @cached_property
    def _piece_ids(self) -> frozenset[int]:
        return frozenset(self.model.ids.values())


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))
