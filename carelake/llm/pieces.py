"""Encoding and decoding with a SentencePiece model, as shortest paths through a weighted transducer.

The transducer reads characters and writes piece ids.  Its parts are the normaliser (a blank becomes U+2581, and one
is put first), an arc for every piece, and byte arcs for characters that no piece spells.  Composed with a text it is
a lattice, and the encoding is its shortest path in the tropical semiring: weights add up along a path and the
least sum wins.

Unigram models weigh every arc by its score.  In a byte-pair model the path depends on which merge comes first, so
the weight stands between neighbouring arcs: none if the merges leave a boundary between the two pieces, infinite if
they would join across it.  Exactly one path of finite weight is left, the one that merging in order would give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
# What a task remembers, at most about 60 MB: the ids of short words, in two generations of this many, and which
# pieces may follow each other.
REMEMBERED_WORDS = 120_000
REMEMBERED_LENGTH = 32
REMEMBERED_STEPS = 200_000
_UNKNOWN_PENALTY = 10.0
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6


class PieceTransducer:
    """A SentencePiece model as a transducer; ``model`` holds the bytes of the model file.

    Models that rewrite characters while normalising, trim blanks or prefer user-defined pieces are refused.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models with the identity normaliser are supported")
        if any(p.type == _USER for p in proto.pieces) or proto.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and byte-pair models without user-defined pieces are supported")
        self.merges = proto.trainer_spec.model_type == 2
        self.prefix = rules.add_dummy_prefix
        self.arcs = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.scores = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.spelled = [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL
            else " ⁇ ".encode() if p.type == _UNKNOWN else p.piece.replace(BLANK, " ").encode()
            for p in proto.pieces
        ]
        # Every beginning of a piece, with the piece's id where it is one itself.
        self.starts = dict.fromkeys((p[:i] for p in self.arcs for i in range(1, len(p))), -1) | self.arcs
        self.unknown_weight = _UNKNOWN_PENALTY - min(self.scores[i] for i in self.arcs.values())
        # No piece goes on after a blank or holds a line break, so texts fall apart there into words.
        apart = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.arcs)
        lines = "\n" if not any("\n" in p for p in self.arcs) else ""
        self.word = re.compile(f" *[^ {lines}]+| +" + "|\n" * bool(lines) if apart else r"(?s).+")
        self.made: dict[str, tuple[float, str, str] | None] = {}
        self.steps: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def _merge(self, piece: str) -> tuple[float, str, str] | None:
        """When the merges have made ``piece``, and of which two parts; None if they never do."""
        if len(piece) == 1:
            return -inf, "", ""
        if piece not in self.made:
            self.made[piece] = None
            rank = -self.scores[self.arcs[piece]]
            for i in range(len(piece) - 1, 0, -1):
                left, right = piece[:i], piece[i:]
                if (a := self._part(left)) and (b := self._part(right)) and self._apart(left, right, rank):
                    self.made[piece] = (max(rank, a[0], b[0]), left, right)
                    break
        return self.made[piece]

    def _part(self, piece: str) -> tuple[float, str, str] | None:
        return self._merge(piece) if len(piece) == 1 or piece in self.arcs else None

    def _apart(self, left: str, right: str, until: float = inf) -> bool:
        """Whether the merges made before ``until`` keep a boundary between two neighbouring pieces."""
        a, a_end = left, until
        while a:
            b, b_end = right, until
            a_made, _, a_next = self._merge(a)
            while b:
                b_made, b_next, _ = self._merge(b)
                joint = self.arcs.get(a + b)
                if joint is not None:
                    # Both parts must still stand by themselves; of equal merges the left one comes first.
                    at = max(-self.scores[joint], a_made, b_made)
                    if at < a_end and (at < b_end or at == b_end < until):
                        return False
                b, b_end = b_next, b_made
            a, a_end = a_next, a_made
        return True

    def _fits(self, before: str, piece: str) -> bool:
        """Whether the merges leave ``piece`` whole behind ``before``, so that the weight between them is finite."""
        return bool(self._merge(piece)) and (not before or self._apart(before, piece))

    def _merged_path(self, word: str) -> list[int]:
        """Where the piece that ends at each place starts, in a byte-pair model.

        All finite paths weigh nothing, and only one leads to any place, so the first to arrive is the shortest.
        Longer arcs are tried first.
        """
        end, starts, steps, size = len(word), self.starts, self.steps, len(self.spelled) + 1
        unknown = -size * size  # a character that is no piece; steps from and to it have negative keys and aren't kept
        since, last = [0] * (end + 1), [None] * (end + 1)
        last[0], at = size - 1, 0
        open_arcs: list[tuple[int, int, int]] = []
        while at < end:
            piece = starts.get(word[at], -1)
            open_arcs.append((at, at + 1, piece if piece >= 0 else unknown))
            for j in range(at + 2, end + 1):
                piece = starts.get(word[at:j])
                if piece is None:
                    break
                if piece >= 0:
                    open_arcs.append((at, j, piece))
            fits = False
            while not fits:
                i, at, piece = open_arcs.pop()
                if last[at] is None:
                    step = last[i] * size + piece
                    fits = steps.get(step)
                    if fits is None:
                        fits = self._fits(word[since[i] : i], word[i:at])
                        if step >= 0:
                            if len(steps) >= REMEMBERED_STEPS:
                                steps.clear()
                            steps[step] = fits
            since[at], last[at] = i, piece
        return since

    def _lightest_path(self, word: str) -> list[int]:
        """Where the piece that ends at each place starts, if every arc weighs its score."""
        end, starts, scores = len(word), self.starts, self.scores
        weight, since = [0.0] + [inf] * end, [0] * (end + 1)
        for i in range(end):
            for j in range(i + 1, end + 1):
                piece = starts.get(word[i:j])
                if piece is None and j > i + 1:
                    break
                if piece is not None and piece >= 0:
                    total = weight[i] - scores[piece]
                elif j == i + 1:
                    total = weight[i] + self.unknown_weight
                else:
                    continue
                if total < weight[j]:
                    weight[j], since[j] = total, i
        return since

    def shortest_path(self, word: str) -> list[int]:
        """Ids of the best path through the lattice of ``word``, which is normalised already."""
        since = self._merged_path(word) if self.merges else self._lightest_path(word)
        path, at = [], len(word)
        while at:
            path.append(word[since[at] : at])
            at = since[at]
        return [number for piece in reversed(path) for number in self._ids(piece)]

    def _ids(self, piece: str) -> list[int]:
        if piece in self.arcs:
            return [self.arcs[piece]]
        data = piece.encode("utf-8", "replace")
        return [self.bytes[b] for b in data] if self.bytes else [self.unknown]

    def encode(self, text: str) -> np.ndarray:
        """Ids of the pieces of a whole text."""
        found = bytearray()
        for word in self.word.findall(" " * (self.prefix and text != "") + text.replace(BLANK, " ")):
            ids = self.known.get(word)
            if ids is None:
                ids = self.known_before.get(word)
                if ids is None:
                    ids = np.array(self.shortest_path(word.replace(" ", BLANK)), np.int32).tobytes()
                if len(word) <= REMEMBERED_LENGTH:
                    if len(self.known) >= REMEMBERED_WORDS:
                        self.known, self.known_before = {}, self.known
                    self.known[word] = ids
            found += ids
        return np.frombuffer(found, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, pieces (the ids), n_pieces, decoded and exact (whether ``decoded`` equals the text), one row per
    row of ``docs``.  Null and empty texts have no pieces and decode to an empty text; null counts as exact.  Texts
    that hold U+2581 itself are not exact, since the model reads it as a blank.  An empty table gives no row, and other
    columns are left out whatever their names.
    """
    # A Python worker keeps the broadcast dictionary, and with it the words it has met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "transducer" not in shared.value:
            shared.value["transducer"] = PieceTransducer(shared.value["model"])
        transducer = shared.value["transducer"]
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                texts = [t.as_py() or "" for t in part.column("text")]
                ids = [transducer.encode(t) for t in texts]
                decoded = [transducer.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()),
                     pa.array(decoded, pa.string()), pa.array([a == b for a, b in zip(texts, decoded)], pa.bool_())],
                    ["doc_id", "pieces", "n_pieces", "decoded", "exact"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        each, "doc_id long, pieces array<int>, n_pieces long, decoded string, exact boolean"
    )
