"""Encode text as the ids of a stored SentencePiece BPE model, and decode ids, in streams.

A BPE segmentation is the one sequence of pieces in which every two neighbours stay apart when
their joined text is merged alone. So the best segmentation up to each character needs only its
last piece and a backpointer, as in Viterbi's algorithm, and the pieces that may end at a
character lie within the longest piece's length. The encoder keeps that window, and hands out ids
as soon as the paths back from all of it meet at one boundary.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm.hashing import slices
from siterank.sources.tables import spread, table_path

SPACE = "▁"
# Words whose ids a worker remembers, and neighbours whose merge it remembers.
CACHE = 1 << 20
NEVER = float("-inf")
MODEL_FILE = "piece_bpe_32k.model"


class PieceModel:
    """A SentencePiece BPE vocabulary: its pieces' ids and scores, and the ids of single bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        # Whatever pieces start with, and whether that is a piece itself.
        self.starts = {piece[:n]: piece[:n] in self.ids for piece in self.ids for n in range(1, len(piece) + 1)}
        self.texts = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        self.known: dict[tuple[str, str], bool] = {}  # answers of apart()

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces gives these two pieces again."""
        return self.merge(left + right) == [x for x in (left, right) if x]

    def merge(self, text: str) -> list[str]:
        """Joins neighbours, the best-scored pair first and the leftmost of equals, until none is a piece."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > NEVER:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts


class StreamingEncoder:
    """Encodes text that arrives in parts, holding back only what later text can still change."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._text = ""
        self._last: list[str] = [""]  # the last piece of the best path to each boundary of _text

    def push(self, text: str) -> list[int]:
        """Takes more text and returns the ids that are certain by now."""
        out: list[int] = []
        longest = self.model.longest
        for at in range(0, len(text), longest):
            self._extend(text[at : at + longest])
            if len(self._text) > longest:
                out += self._commit(self._meeting())
        return out

    def finish(self) -> list[int]:
        """The ids of the rest; the encoder is then ready for another text."""
        out = self._commit(len(self._text))
        self._last = [""]
        return out

    def _extend(self, text: str) -> None:
        start = len(self._text)
        self._text += text
        self._last += [""] * len(text)
        text, last, starts, known = self._text, self._last, self.model.starts, self.model.known
        if len(known) >= CACHE:
            known.clear()
        size = len(text)
        for begin in range(max(0, start - self.model.longest), size):
            before, end = last[begin], begin + 1
            piece = text[begin:end]
            if piece not in starts:  # a character that is no piece stands alone, as its bytes
                last[end] = piece
                continue
            while piece in starts:
                if starts[piece] and end > start:
                    pair = before, piece
                    apart = known.get(pair)
                    if apart is None:
                        apart = known[pair] = self.model.apart(before, piece)
                    if apart:
                        last[end] = piece
                if end == size:
                    break
                end += 1
                piece = text[begin:end]

    def _meeting(self) -> int:
        """The last boundary that every path from the window's boundaries passes."""
        paths = set(range(max(0, len(self._last) - self.model.longest), len(self._last)))
        while len(paths) > 1:
            latest = max(paths)
            paths.remove(latest)
            if latest == 0:
                return 0
            paths.add(latest - len(self._last[latest]))
        return paths.pop()

    def _commit(self, boundary: int) -> list[int]:
        pieces, at = [], boundary
        while at > 0:
            pieces.append(self._last[at])
            at -= len(pieces[-1])
        self._text, self._last = self._text[boundary:], self._last[boundary:]
        ids, byte_ids = self.model.ids, self.model.byte_ids
        return [i for piece in reversed(pieces) for i in ([ids[piece]] if piece in ids else [byte_ids[b] for b in piece.encode()])]


class Codec:
    """Encodes and decodes whole Arrow columns, looking up words that were seen before."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._encoder = StreamingEncoder(model)
        self._words: dict[str, list[int]] = {}
        self._texts = pa.array(model.texts, pa.binary())

    def _ids(self, text: str) -> list[int]:
        return self._encoder.push(text) + self._encoder.finish()

    def _word(self, word: str) -> list[int]:
        known = self._words.get(word)
        if known is None:
            known = self._ids(SPACE + word)
            if len(word) <= 64:
                if len(self._words) >= CACHE:
                    self._words.clear()
                self._words[word] = known
        return known

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; an empty list for an empty or null one.

        No piece goes on past a space that follows other text, so paths always meet there, and
        texts with single spaces are put together from their words' ids.
        """
        texts = pc.fill_null(texts, "")
        runs = pc.or_(pc.match_substring_regex(texts, f"  |{SPACE}|^ | $"), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.if_else(pa.array(runs), "", texts), " ")
        coded = words.flatten().dictionary_encode()
        found = [self._word(w) for w in coded.dictionary.to_pylist()]
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        flat = np.fromiter((i for x in found for i in x), dtype=np.int32, count=int(sizes.sum()))
        order = coded.indices.to_numpy()
        counts, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
        ends = np.cumsum(counts)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)]
        bounds = np.append(0, ends)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        if runs.any():
            parts = [ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
            for i in np.flatnonzero(runs):
                text = texts[int(i)].as_py()
                parts[i] = np.array(self._ids(SPACE + text.replace(" ", SPACE)) if text else [], dtype=np.int32)
            ids, bounds = np.concatenate(parts), np.append(0, np.cumsum([len(x) for x in parts]))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        pieces = self._texts.take(ids.flatten())
        # The pieces already lie end to end in memory, so a text is all from its first to its last.
        cuts = np.frombuffer(pieces.buffers()[1], np.int32)[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(cuts)), pieces.buffers()[2]])
        try:
            joined = joined.cast(pa.string())
        except pa.ArrowInvalid:
            joined = pa.array([x.decode(errors="replace") for x in joined.to_pylist()], pa.string())
        return pc.replace_substring_regex(joined, "^ ", "", max_replacements=1)  # encoding puts a space before a text


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Adds ``ids`` (the text's piece ids), ``n_ids`` and ``text_back`` (whether decoding the ids gives the text).

    ``docs`` has ``text`` and any other columns but these three, which are replaced. A null text has
    no ids and counts as an empty one. The model file is read once on the driver; its vocabulary
    is broadcast, and grows with no table.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))
    docs = docs.drop("ids", "n_ids", "text_back")
    others = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model.value)
        for batch in slices(batches, "text", 1 << 23):
            texts = batch.column("text")
            ids = codec.encode(texts)
            same = pc.equal(codec.decode(ids), pc.fill_null(texts, ""))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pc.list_value_length(ids), same], [*batch.schema.names, "ids", "n_ids", "text_back"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in [*others, "text"]) + ", ids array<int>, n_ids int, text_back boolean"
    return spread(docs).select(*[F.col(f"`{c}`") for c in others], "text").mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every stored document; ``tokenizer_dir`` is TOKENIZER_DIR unless given."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_texts(docs, path).drop("text")
