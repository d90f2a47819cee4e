"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The texts of a batch are cut into words, and every distinct word is encoded
once. All words merge at the same time, as flat arrays of symbols: a round finds
the pair of lowest rank in each word, merges its occurrences from the left, and
closes the gaps. Words in which no pair is left drop out, until none remains.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ledgerspark.llm.common import SLICE_BYTES, slices

SPACE = "\u2581"  # stands for a space in pieces
NONE = np.iinfo(np.int32).max  # rank of a pair that makes no piece
#: Rounds after which the words still merging, long runs without a break, are finished one by one.
ROUNDS = 400
#: Encoded words that a task keeps for later batches, by their number of ids.
KEPT_IDS = 4_000_000

codecs.register_error("each-byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its size, one span after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Vocabulary:
    """The pieces of a model, with the pairs that make them.

    Symbols are numbered like the pieces; characters that occur in pieces only
    together with others, and characters outside all pieces, have no piece of
    their own and are written as the ids of their bytes.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        if library.normalize(" a  \u2460") != f"{SPACE * 2}a{SPACE * 2}\u2460" or not library.is_byte(library.piece_to_id("<0x00>")):
            raise ValueError("only models with byte pieces that leave texts as they are can be used")
        pieces = {library.id_to_piece(i): i for i in ids
                  if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        scores = {i: library.get_score(i) for i in pieces.values()}
        if any(s != int(s) for s in scores.values()):
            raise ValueError("the model's scores are no merge ranks")
        order = {s: rank for rank, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.pieces = len(ids)

        letters = {c: pieces.get(c) for piece in pieces for c in piece}
        for number, c in enumerate((c for c, i in letters.items() if i is None), self.pieces):
            letters[c] = number
        self.symbol = np.full(0x110000, -1, np.int32)  # of each character
        self.symbol[[ord(c) for c in letters]] = list(letters.values())

        symbols = {**letters, **pieces}
        pairs, calm = {}, np.ones(len(order) + 1, bool)
        for piece, made in pieces.items():
            rank = order[scores[made]]
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (made, rank)
                    for part in (left, right):
                        if part in scores and order[scores[part]] >= rank:
                            calm[order[scores[part]]] = False
        self.by_pair = pairs
        self.pairs = np.array(sorted(pairs), np.int64)
        self.made, self.rank = np.array([pairs[k] for k in self.pairs.tolist()], np.int32).reshape(-1, 2).T.copy()
        #: Whether merging a pair of this rank never makes a pair of the same or a lower one.
        self.calm = calm
        #: Whether two bytes in turn can belong to one piece; a text falls apart into words between any others.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True  # within a character
        for piece in pieces:
            data = piece.replace(SPACE, " ").encode()
            self.joined[list(data[:-1]), list(data[1:])] = True

        shown = [b"" if library.is_control(i) else b" \xe2\x81\x87 " if library.is_unknown(i)
                 else bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                 else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.sizes = np.fromiter(map(len, shown), np.int64, len(shown))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.control = np.array([library.is_control(i) for i in ids])
        self.spaced = np.array([library.id_to_piece(i).startswith(SPACE) for i in ids])

    def merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each two symbols make, and its rank."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return self.made[at], np.where(self.pairs[at] == keys, self.rank[at], NONE)


@functools.cache
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def merge_by_heap(symbols: list[int], vocab: Vocabulary) -> list[int]:
    """The symbols of one word with all merges done, lowest rank and leftmost first; -1 where a symbol was merged away."""
    symbols, ends = list(symbols), list(range(1, len(symbols) + 1))
    before, waiting = list(range(-1, len(symbols) - 1)), []

    def consider(i: int) -> None:
        if i >= 0 and ends[i] < len(symbols):
            left, right = symbols[i], symbols[ends[i]]
            if made := vocab.by_pair.get(left << 32 | right):
                heapq.heappush(waiting, (made[1], i, left, right, made[0]))

    for i in range(len(symbols) - 1):
        consider(i)
    while waiting:
        _, i, left, right, piece = heapq.heappop(waiting)
        if symbols[i] != left or ends[i] >= len(symbols) or symbols[ends[i]] != right:
            continue  # one of the two was merged with another symbol
        gone = ends[i]
        symbols[i], symbols[gone], ends[i] = piece, -1, ends[gone]
        if ends[i] < len(symbols):
            before[ends[i]] = i
        consider(before[i])
        consider(i)
    return symbols


def merge_words(chars: np.ndarray, words: np.ndarray, vocab: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """The symbol that begins at each character once all merges are done; -2 within a symbol.

    ``chars`` holds the code points of all words and ``words`` the ascending
    number of each one's word. A character outside all pieces gives -1.
    """
    done = np.full(len(chars), -2, np.int32)
    if not len(chars):
        return done
    at, word, symbols = np.arange(len(chars)), words, vocab.symbol[chars]
    made, rank = (np.r_[x, NONE] for x in vocab.merges(symbols[:-1], symbols[1:]))
    rank[:-1][words[1:] != words[:-1]] = NONE
    for _ in range(rounds):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        least = np.minimum.reduceat(rank, starts)
        if (least == NONE).any():  # these words are finished
            keep = np.repeat(least != NONE, sizes)
            done[at[~keep]] = symbols[~keep]
            at, word, symbols, made, rank = (x[keep] for x in (at, word, symbols, made, rank))
            sizes, least = sizes[least != NONE], least[least != NONE]
            if not len(at):
                return done
        hits = np.flatnonzero(rank == np.repeat(least, sizes))
        # Of overlapping pairs every other one merges, from the left.
        first = np.r_[True, np.diff(hits) != 1]
        run = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
        # A merge that can make a pair of lower rank comes alone, since that pair is next.
        leftmost = np.r_[True, np.diff(word[hits]) != 0]
        hits = hits[((np.arange(len(hits)) - run) % 2 == 0) & (leftmost | vocab.calm[rank[hits]])]

        symbols[hits] = made[hits]
        keep = np.ones(len(at), bool)
        keep[hits + 1] = False
        new = np.cumsum(keep)[hits] - 1
        at, word, symbols, made, rank = (x[keep] for x in (at, word, symbols, made, rank))
        touched = np.zeros(len(at) + 1, bool)
        touched[new] = touched[new - 1] = True  # the first one's neighbour is the spare last place
        changed = np.flatnonzero(touched[:-1])
        rank[changed] = NONE
        inner = changed[changed < len(at) - 1]
        inner = inner[word[inner] == word[inner + 1]]
        made[inner], rank[inner] = vocab.merges(symbols[inner], symbols[inner + 1])
    for places in np.split(np.arange(len(at)), np.flatnonzero(np.diff(word)) + 1):
        final = np.array(merge_by_heap(symbols[places].tolist(), vocab))
        done[at[places]] = np.where(final >= 0, final, -2)
    return done


def encode_words(words: pa.Array, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in turn, and the number of each word's ids."""
    chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    chars = np.where(chars == 32, ord(SPACE), chars)
    owner = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    done = merge_words(chars, owner, vocab)
    # Characters outside all pieces, which never merge, have no symbol; those inside some have one without an id.
    begun = done != -2
    symbols, chars, owner = done[begun], chars[begun], owner[begun]
    bare = (symbols < 0) | (symbols >= vocab.pieces)
    raw = [np.frombuffer(chr(c).encode(), np.uint8) for c in chars[bare].tolist()]
    sizes = np.ones(len(symbols), np.int64)
    sizes[bare] = list(map(len, raw))
    ids = np.repeat(symbols, sizes)
    if raw:
        ids[np.repeat(bare, sizes)] = vocab.bytes[np.concatenate(raw)]
    return ids, np.bincount(owner, sizes, len(words)).astype(np.int64)


@dataclass
class Encoder:
    """Encodes texts, and remembers the words it has met."""

    vocab: Vocabulary
    number: dict[str, int] = field(default_factory=dict)
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for null and empty texts."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        total = int(ends[-1]) if len(ends) else 0
        data = pa.py_buffer(b"".join(texts.cast(pa.binary()).to_pylist()))
        flat = np.frombuffer(data, np.uint8)
        begins = np.r_[True, ~self.vocab.joined[flat[:-1], flat[1:]]][:total]
        begins[np.r_[0, ends[:-1]][np.diff(ends, prepend=0) > 0]] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, total].astype(np.int64)), data)
        coded = words.dictionary_encode()

        if len(self.ids) > KEPT_IDS:
            self.number, self.ids, self.sizes = {}, self.ids[:0], self.sizes[:0]
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            ids, sizes = encode_words(pa.array(new, pa.large_string()), self.vocab)
            self.ids, self.sizes = np.r_[self.ids, ids], np.r_[self.sizes, sizes]
        own = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        taken = self.sizes[own]
        ids = self.ids[spans((np.cumsum(self.sizes) - self.sizes)[own], taken)]
        offsets = np.r_[0, np.cumsum(taken)][np.r_[0, np.searchsorted(starts, ends)]]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def decode(ids: pa.ListArray, vocab: Vocabulary) -> pa.Array:
    """The text of each list of ids without control ids; bytes that are no UTF-8 become U+FFFD each."""
    flat = ids.flatten().to_numpy()
    owner = np.repeat(np.arange(len(ids)), pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
    shown = ~vocab.control[flat]
    flat, owner = flat[shown], owner[shown]
    starts, sizes = vocab.starts[flat], vocab.sizes[flat]
    # The space that encoding puts before a text goes again.
    leading = np.r_[True, owner[1:] != owner[:-1]][:len(flat)] & vocab.spaced[flat]
    starts, sizes = starts + leading, sizes - leading
    data = vocab.shown[spans(starts, sizes)].tobytes()
    offsets = np.r_[0, np.cumsum(np.bincount(owner, sizes, len(ids)).astype(np.int64))]
    texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(data))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array([data[a:b].decode("utf-8", "each-byte") for a, b in zip(offsets, offsets[1:])], pa.string())
    return texts.cast(pa.string())


def tokenize(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text, and ``decoded``, the text that they give back.

    A null text is empty and has no ids. Columns of these names are replaced.
    Repeated rows stay. ``model_file`` is read on the driver and shipped with the
    tasks. Runs where the rows are, without a shuffle.
    """
    with open(os.fspath(model_file), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # the model file: fixed size
    own = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "decoded")))
    at = own.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary(shared.value))
        for batch in slices(batches, at, SLICE_BYTES):
            ids = encoder.encode(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, decode(ids, encoder.vocab)],
                                             names=[*batch.schema.names, "ids", "decoded"])

    schema = StructType([*own.schema]).add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return own.mapInArrow(run, schema)
