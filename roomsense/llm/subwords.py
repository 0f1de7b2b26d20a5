"""Encoding texts with merge-type SentencePiece vocabularies, and decoding them again.

A text is cut where no piece of the vocabulary could reach across. Each segment starts as
single characters; an agenda ordered by score, then by place, holds all adjacent pairs
that together make a piece, and the best pair is merged until none is left. Characters
that are no piece become one piece for each of their bytes. Segments recur, so each
Python worker remembers the ones it met last.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomsense.llm.tables import ship_package

SPACE = "▁"
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
STOPS = ".,;:!?"
#: Segments that a worker remembers, and the longest among them.
KNOWN, KNOWN_LENGTH = 800_000, 40
#: A model must encode this text as the library does, or it is of another kind.
PROBE = " Two  spaces, ÄÖ-Wörter\tand 12.5 %\n日本 \U0001F600 it's é ﬁ " + SPACE


class Vocabulary(dict):
    """The ids of segments as little-endian int32 bytes, worked out when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        special = {i for i in numbers if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        pieces = {library.id_to_piece(i): i for i in numbers if i not in special}
        self.ids = {piece: np.int32(i).tobytes() for piece, i in pieces.items()}
        self.order = {piece: -library.get_score(i) for piece, i in pieces.items() if len(piece) > 1}
        self.byte_ids = [np.int32(library.piece_to_id(f"<0x{b:02X}>")).tobytes() for b in range(256)]
        self.surfaces = [b"" if i in special else library.id_to_piece(i).replace(SPACE, " ").encode() for i in numbers]
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[int(np.frombuffer(i, np.int32)[0])] = bytes([byte])
        self.segments = _segment_pattern(pieces).findall

    def __missing__(self, segment: str) -> bytes:
        found = b"".join(self.ids.get(part) or b"".join(self.byte_ids[b] for b in part.encode())
                         for part in self.merged(segment))
        if len(segment) <= KNOWN_LENGTH:
            if len(self) >= KNOWN:
                self.clear()
            self[segment] = found
        return found

    def merged(self, segment: str) -> list[str]:
        """The pieces that a segment's characters merge into."""
        parts, order, end = list(segment), self.order, len(segment)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(order[pair], i, i + 1, 2) for i in range(end - 1) if (pair := segment[i:i + 2]) in order]
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            # An entry is out of date once one of its parts has grown or has gone.
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != size:
                continue
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = right = after[right]
            if right < end:
                before[right] = left
            for one, two in ((before[left], left), (left, right)):
                if one >= 0 and two < end and (pair := parts[one] + parts[two]) in order:
                    heappush(agenda, (order[pair], one, two, len(pair)))
        return [part for part in parts if part]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; an empty or null text has none."""
        if not text:
            return np.zeros(0, np.int32)
        segments = self.segments(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.__getitem__, segments)), np.int32)

    def decode(self, ids: list[int] | None) -> bytes:
        """The text of ids as UTF-8, without the space that encoding puts in front."""
        text = b"".join(map(self.surfaces.__getitem__, ids or ()))
        return text[1:] if text[:1] == b" " else text


def _segment_pattern(pieces: dict[str, int]) -> re.Pattern:
    """A pattern for segments: cuts lie before spaces, around line ends, and between letters and
    the marks after them, as far as no piece reaches across such a place."""
    def reaches(across: str) -> bool:
        return any(re.search(across, piece) for piece in pieces)

    if reaches(f"[^{SPACE}]{SPACE}"):
        return re.compile("(?s).+")
    line = "" if reaches(r"\n.|.\n") else r"\n"
    stops = "".join(s for s in STOPS if not reaches(f"[{LETTER}]{re.escape(s)}"))
    word = f"[{LETTER}]++(?=[{stops}])|" if stops else ""
    return re.compile(f"{SPACE}*+(?:{word}[^{SPACE}{line}]++)|{SPACE}++" + (f"|{line}" if line else ""))


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's bytes; each Python worker builds it once."""
    return Vocabulary(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file, which then travel to the workers.

    Only models with merges by score, a byte piece for every byte and no changes to the
    characters can be used; others raise an error.
    """
    model = Path(path).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    if vocabulary(model).encode(PROBE).tolist() != library.encode(PROBE):
        raise ValueError(f"{path} is not a merge-type vocabulary with byte pieces and unchanged characters")
    return model


def encode_texts(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids``, the vocabulary's ids of each whole text, without marks for its begin or end.

    Empty and null texts have no ids. A column ``ids`` that was there before is replaced.
    """
    def encoded(texts: pa.Array) -> pa.Array:
        found = [vocabulary(model).encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), pa.int32()))

    return _with_column(documents, text, "ids", T.ArrayType(T.IntegerType()), encoded)


def decode_ids(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids; no ids and null give the empty text.

    Bytes that are no UTF-8 become U+FFFD. A column ``decoded`` that was there before is replaced.
    """
    def decoded(lists: pa.Array) -> pa.Array:
        decode = vocabulary(model).decode
        return pa.array([decode(i).decode(errors="replace") for i in lists.to_pylist()], pa.string())

    return _with_column(encoded, ids, "decoded", T.StringType(), decoded)


def library_differences(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """The rows whose ids or decoded text differ from what the sentencepiece library gives."""
    def checked(texts: pa.Array) -> pa.Array:
        own, library = vocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
        expected = library.encode([t or "" for t in texts.to_pylist()], num_threads=1)
        return pa.array([own.encode(t).tolist() != ids or own.decode(ids).decode(errors="replace") != library.decode(ids)
                         for t, ids in zip(texts.to_pylist(), expected)], pa.bool_())

    return _with_column(documents, text, "differs", T.BooleanType(), checked).where("differs").drop("differs")


def _with_column(frame: DataFrame, source: str, name: str, kind: T.DataType,
                 values: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add a column worked out from another one, a few hundred rows at a time."""
    ship_package(frame.sparkSession)
    kept = [c for c in frame.columns if c != name]
    schema = T.StructType([*(frame.schema[c] for c in kept), T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            columns = [batch.column(c) for c in kept] + [values(batch.column(source))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, name])

    return frame.select(*dict.fromkeys([*kept, source])).mapInArrow(run, schema)
