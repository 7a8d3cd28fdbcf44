"""SentencePiece encoding with merge-type (BPE) vocabularies.

A text is cut where no piece can reach across, and each distinct stretch is
encoded once: an agenda holds its adjacent symbol pairs that form a piece, and
the pair with the best score (the leftmost among equals) is merged until none
is left.  Short stretches keep their agendas side by side in arrays, so that one
round merges the best pair of each; long ones use a heap.  The stretches that an
Arrow batch brings are then checked against the sentencepiece library; any
difference is an error.
"""

from __future__ import annotations

import bisect
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLANK = "▁"
KEPT_STRETCHES = 500_000
SHORT = 48
NONE = np.int64(1 << 30)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A vocabulary with its agenda encoder; made once in each task."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = self.library.get_piece_size()
        normal = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in normal}
        self.costs = {piece: (-self.library.get_score(i)) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{BLANK}]{BLANK}|\n.|.\n", piece, re.S) for piece in self.ids):
            raise ValueError("pieces of this vocabulary reach across blanks or line ends")
        self.stretch = re.compile("\n| *[^ \n]+| +")
        self._index_pairs()
        self.known: dict[str, bytes] = {}
        self.line_end = np.array(self.encode_stretch("\n"), np.int32)
        if len(self.line_end) != 1:
            raise ValueError("this vocabulary has no single id for a line end")

    def _index_pairs(self) -> None:
        """All pairs of symbols that form a piece, sorted, with the piece's rank by score and its id."""
        characters = sorted({c for piece in self.ids for c in piece})
        size = self.library.get_piece_size()
        symbols = self.ids | {c: size + i for i, c in enumerate(c for c in characters if c not in self.ids)}
        self.extra = len(symbols) - len(self.ids)
        self.span = size + self.extra
        self.characters = np.array(list(map(ord, characters)), np.int64)
        self.character_ids = np.array([symbols[c] for c in characters], np.int64)
        ranks = {cost: rank for rank, cost in enumerate(sorted(set(self.costs.values())))}
        pairs = sorted(
            (symbols[piece[:k]] * self.span + symbols[piece[k:]], ranks[self.costs[piece]], i)
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        )
        self.pairs, self.pair_ranks, self.pair_ids = (np.array(x, np.int64) for x in zip(*pairs))

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NONE if the two form no piece) and piece of each pair of symbols; unknown characters are negative."""
        wanted = left * self.span + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], NONE), self.pair_ids[at]

    def encode_short(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short stretches end to end, and how many each has: in each round, every stretch merges its best pair."""
        codes = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        symbols = np.where(self.characters[at] == codes, self.character_ids[at], -codes - 1)
        sizes = np.array(list(map(len, stretches)))
        owner = np.repeat(np.arange(len(stretches)), sizes)
        ranks, merged = self._ranked(symbols, np.append(symbols[1:], -1))
        ranks[np.cumsum(sizes) - 1] = NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat((ranks << 32) | np.arange(len(ranks)), first)
            more = best < (NONE << 32)
            if not more.all():
                over = ~np.repeat(more, np.diff(first, append=len(owner)))
                done.append((owner[over], symbols[over]))
                shift = np.cumsum(over)
                owner, symbols, ranks, merged = (x[~over] for x in (owner, symbols, ranks, merged))
                best = best[more] & 0xFFFFFFFF
                best -= shift[best]
            else:
                best &= 0xFFFFFFFF
            if not len(owner):
                break
            symbols[best] = merged[best]
            ranks[best] = ranks[best + 1]
            keep = np.ones(len(owner), bool)
            keep[best + 1] = False
            owner, symbols, ranks, merged = (x[keep] for x in (owner, symbols, ranks, merged))
            best -= np.arange(len(best))
            for left in (best[(best > 0) & (owner[best - 1] == owner[best])] - 1, best[(best + 1 < len(owner)) & (owner[np.minimum(best + 1, len(owner) - 1)] == owner[best])]):
                ranks[left], merged[left] = self._ranked(symbols[left], symbols[left + 1])
            last = best[(best + 1 == len(owner)) | (owner[np.minimum(best + 1, len(owner) - 1)] != owner[best])]
            ranks[last] = NONE
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], symbols[order]
        odd = (symbols < 0) | (symbols >= self.span - self.extra)
        if odd.any():
            characters = [list(chr(-x - 1) if x < 0 else chr(self.characters[self.character_ids == x][0])) for x in symbols[odd].tolist()]
            spelled = [[self.bytes[b] for b in c[0].encode()] for c in characters]
            times = np.ones(len(symbols), np.int64)
            times[odd] = list(map(len, spelled))
            owner, odd, symbols = np.repeat(owner, times), np.repeat(odd, times), np.repeat(symbols, times)
            symbols[odd] = list(chain.from_iterable(spelled))
        return symbols.astype(np.int32), np.bincount(owner, minlength=len(stretches))

    def encode_stretch(self, text: str) -> tuple[int, ...]:
        """Ids of ``text`` by merging its best pair again and again."""
        if text in self.ids and len(text) == 1:
            return (self.ids[text],)
        symbols: list[str] = list(text)
        costs, n = self.costs, len(symbols)
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        if agenda:
            heapq.heapify(agenda)
            after, before = list(range(1, n + 1)), list(range(-1, n - 1))
            while agenda:
                _, i, pair = heapq.heappop(agenda)
                left, j = symbols[i], after[i]
                if not left or j >= n or len(left) + len(symbols[j]) != len(pair) or left + symbols[j] != pair:
                    continue
                symbols[i], symbols[j] = pair, ""
                k = after[i] = after[j]
                if k < n:
                    before[k] = i
                    if (wider := pair + symbols[k]) in costs:
                        heapq.heappush(agenda, (costs[wider], i, wider))
                h = before[i]
                if h >= 0 and (wider := symbols[h] + pair) in costs:
                    heapq.heappush(agenda, (costs[wider], h, wider))
        out: list[int] = []
        for symbol in symbols:
            if symbol:
                if symbol in self.ids:
                    out.append(self.ids[symbol])
                else:
                    out += [self.bytes[b] for b in symbol.encode()]
        return tuple(out)

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches and check them with the library, all in one call."""
        stretches.sort(key=len)
        short = bisect.bisect_right(stretches, SHORT, key=len)
        written = [s.replace(" ", BLANK) for s in stretches]
        ids, sizes = self.encode_short(written[:short]) if short else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        if short < len(written):
            long = [self.encode_stretch(s) for s in written[short:]]
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(long), np.int32)])
            sizes = np.concatenate([sizes, np.fromiter(map(len, long), np.int64)])
        # the library is fastest with short texts
        parts = ["\n" + "\n".join(stretches[a : a + 32]) for a in range(0, len(stretches), 32)]
        theirs = np.fromiter(chain.from_iterable(x[1:] for x in self.library.encode(parts, num_threads=1)), np.int32)
        line_ends = theirs == self.line_end
        known, known_sizes = theirs[~line_ends], np.diff(np.flatnonzero(line_ends), append=len(theirs)) - 1
        if not (np.array_equal(known_sizes, sizes) and np.array_equal(known, ids)):
            raise ValueError("the agenda encoder and the sentencepiece library give different ids")
        data, bounds = ids.tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.known.update(zip(stretches, map(data.__getitem__, map(slice, [0, *bounds], bounds))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text (32-bit integers end to end), as the library gives them without begin and end ids."""
        for at in range(0, len(texts), 256):
            cut = [self.stretch.findall(self.library.normalize(text).replace(BLANK, " ")) for text in texts[at : at + 256]]
            if len(self.known) > KEPT_STRETCHES:
                self.known = {}
            self.known["\n"] = self.line_end.tobytes()
            fresh = set().union(*cut).difference(self.known)
            if fresh:
                self.learn(list(fresh))
            for stretches in cut:
                yield b"".join(map(self.known.__getitem__, stretches))


ENCODED = "doc_id long, n_tokens long, ids array<int>"
DECODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(model_file)
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            ids = list(pieces.encode(part.column("text").fill_null("").to_pylist()))
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), lists], ["doc_id", "n_tokens", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], model_file: str, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [str(i) for i in range(library.get_piece_size())]
    for batch in batches:
        lists = batch.column("ids")
        values, bounds = lists.values.to_numpy(), lists.offsets.to_pylist()
        digests, texts = [], []
        for begin, end in pairwise(bounds):
            ids = values[begin:end].tolist()
            digests.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
            texts.append(hashlib.sha256(library.decode(ids).encode() if ids else b"").hexdigest())
        columns = {"doc_id": batch.column("doc_id"), "n_tokens": batch.column("n_tokens"), "ids_sha256": pa.array(digests, pa.string()), "decoded_sha256": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_pydict(columns | ({"ids": lists} if keep_ids else {}))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("cast(doc_id as long) doc_id", "text")


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every whole text; null and empty texts have no ids."""
    model_file = model_file or default_model()
    return _texts(docs).mapInArrow(lambda batches: _encoded(batches, model_file), ENCODED)


def decode_documents(encoded: DataFrame, model_file: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Audit columns of encoded documents: digests of the ids and of the text that the library decodes from them; ``ids`` too if wanted."""
    model_file = model_file or default_model()
    kinds = DECODED + ", ids array<int>" * keep_ids
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(lambda batches: _decoded(batches, model_file, keep_ids), kinds)


def round_trip(docs: DataFrame, model_file: str | None = None, keep_ids: bool = False) -> DataFrame:
    """:func:`decode_documents` of :func:`encode_documents`, by one Python worker for each task instead of two.

    The ids do not pass through the JVM between the two steps.
    """
    model_file = model_file or default_model()
    kinds = DECODED + ", ids array<int>" * keep_ids
    return _texts(docs).mapInArrow(lambda batches: _decoded(_encoded(batches, model_file), model_file, keep_ids), kinds)
