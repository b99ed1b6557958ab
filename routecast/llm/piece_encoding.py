"""SentencePiece encoding that keeps the place of every piece in the original text.

The model first normalises a text: the longest prefix found in its compiled
character map is replaced, again and again, and each output byte remembers the
input byte it came from. The pieces tile the normalised text, so their borders
lead through that record back to byte spans of the original.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The mark that stands for a space in pieces, "\u2581", has three bytes.
SPACE_BYTES = 3
ENCODED = "ids binary, starts array<int>, ends array<int>, decoded string"


def piece_bytes(model) -> np.ndarray:
    """For every id the UTF-8 bytes of normalised text that its piece covers; -1 if that depends on the text."""
    sizes = np.zeros(model.get_piece_size(), dtype=np.int64)
    for i in range(len(sizes)):
        if model.is_unknown(i):
            sizes[i] = -1
        elif model.is_byte(i):
            sizes[i] = 1
        elif not model.is_control(i):
            sizes[i] = len(model.id_to_piece(i).encode("utf-8"))
    return sizes


def plain_prefix(definition: bytes) -> int | None:
    """Bytes put before every text by a model whose character map is empty; None for models that rewrite texts.

    Such a model only marks spaces, so source places follow by counting them.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto.FromString(definition)
    rules, suffix = model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or suffix:
        return None
    return SPACE_BYTES if rules.add_dummy_prefix else 0


def whole_characters(letters: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends between ``borders``, widened to the borders of UTF-8 characters."""
    first = np.concatenate([np.flatnonzero(letters & 0xC0 != 0x80), [len(letters)]])
    return first[np.searchsorted(first, borders[:-1], "right") - 1], first[np.searchsorted(first, borders[1:], "left")]


def original_spans(
    model, text: bytes, ids: np.ndarray, sizes: np.ndarray, prefix: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte in ``text`` of every piece; begin and end marks have empty spans.

    The byte pieces that spell out one character all have that character's span.
    """
    length = sizes[ids]
    if (length < 0).any():
        shown = model.encode(text.decode("utf-8"), out_type=str, add_bos=True, add_eos=True)
        length = np.where(length < 0, [len(piece.encode("utf-8")) for piece in shown], length)
    borders = np.concatenate([[0], np.cumsum(length)])
    if not borders[-1]:
        return np.zeros(len(ids), dtype=np.int32), np.zeros(len(ids), dtype=np.int32)
    letters = np.frombuffer(text, dtype=np.uint8)
    if prefix is None:
        normal, source = model.normalize(text, with_offsets=True)
        starts, ends = whole_characters(np.frombuffer(normal, dtype=np.uint8), borders)
        source = np.asarray(source, dtype=np.int64)
        starts, ends = source[starts], source[ends]
    else:
        spaces = np.flatnonzero(letters == ord(" "))
        grown = spaces + (SPACE_BYTES - 1) * np.arange(len(spaces)) + prefix
        before = np.searchsorted(grown, borders, "left")
        places = np.maximum(borders - prefix - (SPACE_BYTES - 1) * before, 0)
        # Only single-byte pieces can begin or end inside a character.
        starts, ends = whole_characters(letters, places) if (length == 1).any() else (places[:-1], places[1:])
    return starts.astype(np.int32), np.where(length > 0, ends, starts).astype(np.int32)


def encode_pieces(text: Column, model_file: str, chunk: int = 200) -> Column:
    """Encode each text with a SentencePiece model and decode it again.

    Gives a struct of ``ids`` (begin and end ids included, little-endian
    unsigned 32-bit integers as training shards store them), ``starts`` and
    ``ends`` (each piece's byte span in the original text) and ``decoded``.
    There is no sampling. Texts are encoded whole, one at a time, and handed
    back after each ``chunk`` of them, so a task holds few pieces at once. The
    model is read once, where the job is started. A null text counts as empty.
    """
    with open(model_file, "rb") as file:
        definition = file.read()
    prefix = plain_prefix(definition)

    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        sizes = piece_bytes(model)
        for texts in arrays:
            for begin in range(0, max(len(texts), 1), chunk):
                yield encode_chunk(model, texts[begin : begin + chunk], sizes, prefix)

    return F.arrow_udf(encode, ENCODED)(text)


def encode_chunk(model, texts: pa.Array, sizes: np.ndarray, prefix: int | None) -> pa.StructArray:
    packed, starts, ends, decoded = [], [], [], []
    for value in texts:
        content = value.as_py() or ""
        pieces = model.encode(content, add_bos=True, add_eos=True)
        ids = np.array(pieces, dtype="<u4")
        low, high = original_spans(model, content.encode("utf-8"), ids, sizes, prefix)
        packed.append(ids.tobytes())
        starts.append(low)
        ends.append(high)
        decoded.append(model.decode(pieces))
    borders = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in starts])]).astype(np.int32))
    lists = [
        pa.ListArray.from_arrays(borders, pa.array(np.concatenate([np.empty(0, np.int32), *part])))
        for part in (starts, ends)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(packed, pa.binary()), *lists, pa.array(decoded, pa.string())],
        names=["ids", "starts", "ends", "decoded"],
    )
