"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

A rank file lists every token's bytes with its rank. Written as a sentencepiece BPE model
(each byte as one character, score = minus the rank, no normalisation), the same merges
come out, and token ids equal ranks. Texts are first split by a pattern and each piece is
encoded by itself. Decoding puts the tokens' bytes back in a row.

Texts stream through the executors batch by batch, so memory is bounded by one Arrow batch
and the ids of one text; nothing is shuffled. A null text counts as empty and has no ids;
decoding null ids gives null.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import free_name

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Stretches of text a worker remembers the ids of, and ids it gathers before it hands rows back.
REMEMBERED = 400_000
IDS_PER_BATCH = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranks) - 1}")
    return [ranks[rank] for rank in range(len(ranks))]


def _as_chars(data: bytes) -> str:
    """One character per byte, with the byte's value as its code; a model can't hold code 0."""
    return data.decode("latin-1").replace("\0", "\u0100")


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_chars(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class TextEncoder:
    """Encodes texts one by one; remembers the ids of stretches it has seen.

    A single space between two other characters always begins a piece, so a text without
    other white space beside its spaces can be cut there first. The cut stretches, mostly
    words, repeat, and a repeated one costs a look-up.
    """

    def __init__(self, model: bytes, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self.split = regex.compile(pattern).findall
        self.cut_at_spaces = pattern == SPLIT_PATTERN
        self.space_beside_space = regex.compile(r"\s | \s|^ | $").search
        self.encode_pieces = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.known: dict[str, bytes] = {}
        # A piece that is a token as it stands gets that token's id, even where no chain of
        # merges leads to it.
        merged = self.encode_pieces([_as_chars(token) for token in tokens], num_threads=1)
        self.unmerged = {_as_chars(tokens[rank]): [rank] for rank, ids in enumerate(merged) if ids != [rank]}

    def _learn(self, stretches: list[str]) -> None:
        cut = [[_as_chars(piece.encode()) for piece in self.split(stretch)] for stretch in stretches]
        pieces = list(chain.from_iterable(cut))
        ids = self.encode_pieces(pieces, num_threads=1) if pieces else []
        if self.unmerged:
            ids = [self.unmerged.get(piece, found) for piece, found in zip(pieces, ids)]
        rest = iter(ids)
        for stretch, own in zip(stretches, cut):
            self.known[stretch] = array("i", chain.from_iterable(islice(rest, len(own)))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        if not self.cut_at_spaces or "\0" in text or self.space_beside_space(text):
            stretches = [text]
        else:
            stretches = text.replace(" ", "\0 ").split("\0")
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        if new := [stretch for stretch in set(stretches) if stretch not in known]:
            self._learn(new)
        ids = np.frombuffer(b"".join(map(known.__getitem__, stretches)), dtype=np.int32)
        if len(stretches) == 1:
            known.pop(text)  # a whole text will hardly come again
        return ids


def encode(docs: DataFrame, rank_file: str, text: str = "text", into: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with an int array column ``into`` (replaced if present): the ids of ``text``.

    ``rank_file`` is read where the job is started and travels to the executors with it.
    """
    tokens = read_ranks(rank_file)
    model = sentencepiece_model(tokens)
    docs = docs.drop(into) if into != text else docs.withColumnRenamed(into, text := free_name(docs, into))
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(model, tokens, pattern)
        for batch in batches:
            column, first, ids, held = batch.column(batch.schema.get_field_index(text)), 0, [], 0
            for row, value in enumerate(column, 1):
                ids.append(encoder.encode(value.as_py() or ""))
                held += len(ids[-1])
                if held >= IDS_PER_BATCH or row == len(column):
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    part = batch.slice(first, row - first)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
                        names=[*batch.schema.names, into])
                    first, ids, held = row, [], 0

    return docs.mapInArrow(encoded, schema)


def _joined(values: pa.BinaryArray) -> bytes:
    """All values one after the other, as they lie in the array's own buffer."""
    return values.buffers()[2].to_pybytes() if len(values) else b""


def decode(docs: DataFrame, rank_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with a binary column ``into`` (replaced if present): the bytes behind ``ids``."""
    tokens = read_ranks(rank_file)
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(tokens, pa.binary())
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            texts = [_joined(vocabulary.take(one.values)) if one.is_valid else None for one in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, into])

    return docs.mapInArrow(decoded, schema)


def id_digest(ids: str) -> F.Column:
    """SHA-256 of the decimal ids joined by single spaces, in lower-case hex."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256)
