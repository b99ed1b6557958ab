"""Exact token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One white-space character between two others: byte-level tokenizers always start a new word there.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \n](?=\S)")
#: How byte-level BPE vocabularies of this family part a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space without a break, which the fast tokenizer's pattern cannot get through.
LONG_SPACE = re.compile(r"\s{5000}")


def safe_pieces(text: str, size: int) -> Iterator[str]:
    """Cut a text after about ``size`` characters each, only where no token can reach across."""
    start = 0
    while len(text) - start > size:
        boundary = SAFE_BOUNDARY.search(text, start + size)
        if not boundary:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def count_tokens(
    text: Column,
    ranks_file: str,
    special_tokens: dict[str, int],
    definition_file: str,
    batch_bytes: int = 250_000,
    piece_chars: int = 50_000,
) -> Column:
    """The number of tokens of each text under the byte-level BPE vocabulary in ``ranks_file`` (tiktoken format).

    No begin, end or padding tokens are added; a string of ``special_tokens``
    inside a text counts as the one token it names. Texts go to the tokenizer in
    batches of about ``batch_bytes``, longer ones in pieces of ``piece_chars``
    cut at boundaries that tokens never cross, so memory is bounded by a batch
    and not by the longest text. Pieces with thousands of white-space characters
    in a row go to the slower tokenizer in ``definition_file``, which holds the
    same vocabulary. Both files are read once, where the job is started. A null
    text has no tokens (0).
    """
    with open(ranks_file, "rb") as ranks, open(definition_file, encoding="utf-8") as definition:
        lines, slow = ranks.read(), definition.read()

    def lengths(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken
        from tokenizers import Tokenizer

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        encoding = tiktoken.Encoding(
            "counting", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens
        )
        patient = None
        for texts in arrays:
            totals = np.zeros(len(texts), dtype=np.int64)
            owners: list[int] = []
            pieces: list[str] = []
            held = 0

            def encode() -> None:
                # One thread, as Spark already runs one task for each core.
                encoded = encoding.encode_batch(pieces, num_threads=1, allowed_special="all")
                np.add.at(totals, owners, [len(tokens) for tokens in encoded])

            for row, value in enumerate(texts):
                for piece in safe_pieces(value.as_py() or "", piece_chars):
                    if LONG_SPACE.search(piece):
                        patient = patient or Tokenizer.from_str(slow)
                        totals[row] += len(patient.encode(piece, add_special_tokens=False).ids)
                        continue
                    owners.append(row)
                    pieces.append(piece)
                    held += len(piece.encode("utf-8"))
                    if held >= batch_bytes:
                        encode()
                        owners, pieces, held = [], [], 0
            if pieces:
                encode()
            yield pa.array(totals)

    return F.arrow_udf(lengths, "long")(text)
