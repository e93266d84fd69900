"""Encoding into vocabulary pieces with the place of each piece in the source text.

Texts are normalised here, by the longest matching entry of the model's compiled
character map, and every normalised byte remembers the source byte it came from.
The piece model then encodes the normalised text as it stands, and the pieces'
lengths, added up, lead back to source bytes.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.frames import table, with_arrow_columns
from venuegrid.llm.textarrays import lists

BLANK = "▁".encode()
MODEL = "piece_bpe_32k.model"


class CharacterMap:
    """The compiled character map of a model: a double-array trie of byte strings and their replacements.

    The map starts with the trie's size in bytes; then come its 32-bit units and
    the replacements, each ended by a zero byte. A unit holds a label in its low
    byte, a leaf flag in bit 8 and the offset to its children in the upper bits.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], dtype="<u4").tolist()
        self.texts = blob[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` holds at ``start``."""
        if not self.units:
            return None
        found = None
        at = self._children(self.units[0])
        for i in range(start, len(text)):
            at ^= text[i]
            unit = self.units[at]
            if unit & 0x800000FF != text[i]:
                break
            at ^= self._children(unit)
            if unit & 0x100:
                place = self.units[at] & 0x7FFFFFFF
                found = i + 1 - start, self.texts[place : self.texts.index(b"\0", place)]
        return found


class PieceEncoder:
    """A piece model that returns ids together with source spans."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.leading_blank = rules.add_dummy_prefix
        self.trims = rules.remove_extra_whitespaces
        self.blank = BLANK if rules.escape_whitespaces else b" "
        self.trailing = spec.trainer_spec.treat_whitespace_as_suffix
        self.kept = sorted((p.piece.encode() for p in spec.pieces if p.type == p.USER_DEFINED), key=len, reverse=True)
        self.decoder = SentencePieceProcessor(model_proto=model)
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces])
        self.unknown = self.decoder.unk_id()
        spec.ClearField("normalizer_spec")
        rules = spec.normalizer_spec
        rules.name = "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.encoder = SentencePieceProcessor(model_proto=spec.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it came from."""
        source = text.encode()
        if not source:
            return "", np.zeros(1, np.int64)
        if not self.map.units and not self.trims and not self.kept and not self.trailing:
            return self._replace_blanks(text, source)
        parts: list[bytes] = []
        origin: list[int] = []
        at = 0
        while at < len(source):
            whole = next((k for k in self.kept if source.startswith(k, at)), None)
            size, new = (len(whole), whole) if whole else self.map.longest(source, at) or (0, b"")
            if not size:
                lead = source[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = source[at : at + size]
            if not whole:
                for unit in new.replace(b" ", b"\0 \0").split(b"\0"):
                    if unit == b" ":
                        if self.trims and (not parts or parts[-1] == self.blank):
                            continue
                        unit = self.blank
                    if unit:
                        parts.append(unit)
                        origin += [at] * len(unit)
            else:
                parts.append(new)
                origin += range(at, at + size)
            at += size
        if self.trims:
            while parts and parts[-1] == self.blank:
                del origin[-len(parts.pop()) :]
        if self.leading_blank and parts:
            if self.trailing:
                parts.append(self.blank)
                origin += [len(source)] * len(self.blank)
            else:
                parts.insert(0, self.blank)
                origin = [origin[0]] * len(self.blank) + origin
        return b"".join(parts).decode(), np.array([*origin, len(source)])

    def _replace_blanks(self, text: str, source: bytes) -> tuple[str, np.ndarray]:
        blank = self.blank.decode()
        sizes = np.where(np.frombuffer(source, dtype=np.uint8) == 0x20, len(self.blank), 1)
        origin = np.repeat(np.arange(len(source)), sizes)
        front = len(self.blank) if self.leading_blank else 0
        new = text.replace(" ", blank)
        return (blank + new if front else new), np.concatenate([np.zeros(front, np.int64), origin, [len(source)]])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a text, and the source byte at which each piece starts (with an end)."""
        normal, origin = self.normalise(text)
        ids = np.array(self.encoder.encode(normal), dtype=np.int32)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            sizes = np.array([len(p.encode()) for p in self.encoder.encode(normal, out_type=str)])
        return ids, origin[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode(df: DataFrame, model_path: str | None = None, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``piece_ids``, ``piece_starts`` and ``decoded`` to each row.

    ``piece_starts`` holds the source byte at which each piece begins, and the
    text's length in bytes as its last entry. Null texts count as empty and give
    no pieces. New columns replace old ones of the same name. The model is read
    on the driver (default: the piece model in the folder ``TOKENIZER_DIR`` names).
    """
    model = Path(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).read_bytes()

    def run(texts: pa.Array):
        encoder = _encoder(model)
        found = [encoder.encode(t or "") for t in texts.to_pylist()]
        decoded = [encoder.decode(ids) for ids, _ in found]
        return [lists([f[0] for f in found], pa.int32()), lists([f[1] for f in found], pa.int32()), pa.array(decoded, pa.string())]

    return with_arrow_columns(df, text, "piece_ids array<int>, piece_starts array<int>, decoded string", run, drop)


def digest(df: DataFrame) -> DataFrame:
    """Replace pieces and decoded text by their number and SHA-256 digests."""
    ids = F.concat_ws(",", F.col("piece_ids").cast("array<string>"))
    return df.withColumns(
        {
            "n_tokens": F.size("piece_ids").cast("long"),
            "ids_sha256": F.sha2(ids, 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    ).drop("piece_ids", "piece_starts", "decoded")


def encode_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Piece counts and digests of every document."""
    docs = table(spark, raw_dir, "documents").select("doc_id", "text")
    return digest(encode(docs, drop=("text",)))
