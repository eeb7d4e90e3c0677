"""Byte-pair SentencePiece encoding and decoding as shortest paths through a transducer.

The vocabulary compiles into a transducer that reads characters and writes pieces:
its states are the beginnings of pieces, and a character that no piece covers is
spelled by byte pieces. Composed with a word, it gives the arcs that lead from one
place in the word to a later one. Two pieces may follow each other only where the
merges that form them would not have joined them across their border first; any
other pairing costs infinity. The cheapest path to the end (the tropical semiring:
costs add along a path, the least one wins) is then the byte-pair encoding. No more
than one path of finite cost leads to any place, so it is enough to remember the
piece that ends there.

No piece runs from a letter into the next blank, so texts are encoded word by word:
all new words of some texts at once, in arrays. Pieces of several blanks form after
all others, from the left; they are laid over what a word leaves of its blanks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Characters of texts encoded at once, and of words remembered by one Python worker (some ten bytes each).
AT_ONCE, REMEMBERED = 1 << 17, 1 << 22
#: Slots for pairs of pieces that are known to fit together or not; a new pair takes the place of an old one.
PAIR_SLOTS = 1 << 19
NORMAL, BYTE = 1, 6
BYTE_PAIR = 2
#: In place of the piece that ends somewhere: none does, or a word begins there. Lower numbers stand for characters without a piece.
UNREACHED, BEGIN, UNKNOWN = -(1 << 30), -1, -2
NEVER = float("inf")


class Transducer:
    """Encodes and decodes texts; compiled from a model file's bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != BYTE_PAIR or spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("only byte-pair models that keep the text as it is are supported")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        output = [p.piece.encode() if p.type == NORMAL else b"" for p in proto.pieces]
        self.bytes = {}
        for number, piece in enumerate(proto.pieces):
            if piece.type == BYTE:
                value = int(piece.piece[3:5], 16)
                self.bytes[value], output[number] = number, bytes([value])
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        self.output = pa.array(output, pa.binary())
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.blanks = {len(p): pieces.pop(p) for p in [*pieces] if len(p) > 1 and not p.strip(SPACE)}
        self.blanks[1] = pieces[SPACE]
        self._compile(pieces, {i: -proto.pieces[i].score if len(p) > 1 else -1.0 for p, i in pieces.items()}, len(output))
        self.pairs, self.fitting = np.full(PAIR_SLOTS, -1, np.int64), np.zeros(PAIR_SLOTS, bool)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _compile(self, pieces: dict[str, int], formed: dict[int, float], size: int) -> None:
        """``formed`` tells when a piece is merged: characters are there from the start, the others follow by falling score."""
        self.formed = np.full(size, -1.0)
        self.formed[[*formed]] = [*formed.values()]
        #: The two pieces that each piece is merged from.
        self.halves = np.full((size, 2), -1, np.int64)
        cuts = [(formed[i], i, pieces[p[:k]], pieces[p[k:]]) for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        cuts = np.array(sorted(cuts, key=lambda c: c[0]), np.float64).reshape(-1, 4)
        joined = cuts[:, 2].astype(np.int64) << 32 | cuts[:, 3].astype(np.int64)
        order = np.argsort(joined, kind="stable")
        self.joined, self.joined_at = joined[order], cuts[order, 0]
        # Pieces of one length depend on shorter ones alone, so they are decided together.
        length = {i: len(p) for p, i in pieces.items()}
        whole = cuts[:, 1].astype(np.int64)
        lengths = np.array([length[i] for i in whole.tolist()], np.int64)
        formable = self.formed < 0
        for n in np.unique(lengths):
            some = np.flatnonzero(lengths == n)
            left, right = (cuts[some, k].astype(np.int64) for k in (2, 3))
            fit = formable[left] & formable[right] & (np.maximum(self.formed[left], self.formed[right]) < cuts[some, 0])
            fit[fit] = self._may_follow(left[fit], right[fit], cuts[some[fit], 0])
            self.halves[whole[some[fit]]] = np.stack([left[fit], right[fit]], axis=1)
            formable[whole[some[fit]]] = True
        self._lay_out({p: i for p, i in pieces.items() if formable[i]})

    def _lay_out(self, pieces: dict[str, int]) -> None:
        """One table of all arcs: that of a state and a character lies at the state's offset plus the character's number.

        Offsets are tried until a state's arcs fall on free slots; ``owner`` tells whose arc a slot holds.
        """
        states, accepted, leaving = {"": 0}, [-1], [[]]
        numbers = {c: k for k, c in enumerate(sorted({c for p in pieces for c in p}))}
        for p, i in pieces.items():
            for k in range(1, len(p) + 1):
                if p[:k] not in states:
                    leaving[states[p[:k - 1]]].append((numbers[p[k - 1]], len(states)))
                    states[p[:k]] = len(states)
                    accepted.append(-1)
                    leaving.append([])
            accepted[states[p]] = i
        self.accepted = np.array(accepted, np.int32)
        # Characters outside the vocabulary lead to a stretch behind the slots, which no state owns.
        slots = 1 << (8 * len(states)).bit_length()
        self.numbers = np.full(0x110000, slots, np.int32)
        self.numbers[[ord(c) for c in numbers]] = [*numbers.values()]
        self.offset = np.zeros(len(states), np.int32)
        self.owner, self.target = np.full(2 * slots, -1, np.int32), np.zeros(2 * slots, np.int32)
        draw = np.random.default_rng(1)
        for state in sorted(range(len(states)), key=lambda x: -len(leaving[x])):
            if leaving[state]:
                character, to = np.array(leaving[state]).T
                while (self.owner[(at := int(draw.integers(slots - len(numbers)))) + character] >= 0).any():
                    pass
                self.offset[state], self.owner[at + character], self.target[at + character] = at, state, to

    def _may_follow(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether both pieces of each pair are complete, before ``until``, before any merge across their border happens.

        Undoes the latest merge on either side again and again; before each one,
        the two pieces at the border stood side by side until it happened.
        """
        fit = np.zeros(len(left), bool)
        at = np.arange(len(left))
        while len(at):
            key = left << 32 | right
            place = np.minimum(np.searchsorted(self.joined, key), len(self.joined) - 1)
            merged = np.where(self.joined[place] == key, self.joined_at[place], NEVER)
            one, other = self.formed[left], self.formed[right]
            open_ = merged >= until
            whole = (one < 0) & (other < 0)
            fit[at[open_ & whole]] = True
            go = open_ & ~whole
            at, left, right, one, other = at[go], left[go], right[go], one[go], other[go]
            # Of equal merges the left one happens first.
            until = np.where(one > other, one, np.nextafter(other, NEVER))
            left, right = np.where(one > other, self.halves[left, 1], left), np.where(one > other, right, self.halves[right, 0])
        return fit

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the second piece of each pair may stand behind the first."""
        key = left.astype(np.int64) << 32 | right
        slot = (key * 0x9E3779B97F4A7C1 >> 24) & (PAIR_SLOTS - 1)
        found = self.fitting[slot]
        new = np.flatnonzero(self.pairs[slot] != key)
        if len(new):
            asked, back = np.unique(key[new], return_inverse=True)
            fit = self._may_follow(asked >> 32, asked & 0xFFFFFFFF, np.full(len(asked), NEVER))
            found[new] = fit[back]
            # Of pairs that share a slot, the last one stays, with its own answer.
            self.pairs[slot[new]] = key[new]
            self.fitting[slot[new]] = False
            self.fitting[slot[new]] = self._kept(slot[new], key[new], found[new])
        return found

    def _kept(self, slots: np.ndarray, keys: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The answer for the pair that each slot holds now."""
        by_key = np.argsort(keys, kind="stable")
        return found[by_key[np.searchsorted(keys[by_key], self.pairs[slots])]]

    def paths(self, words: list[str]) -> list[bytes]:
        """The piece ids of each word, as bytes of 32-bit integers. Words have one blank at most, at their beginning."""
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.int32)
        size, count = len(chars), len(words)
        number = np.repeat(np.arange(count, dtype=np.int32), lengths)
        ends = np.cumsum(lengths, dtype=np.int32)
        # A word has a place before each character and one at its end.
        place = np.arange(size, dtype=np.int32) + number
        begins = ends - lengths + np.arange(count, dtype=np.int32)

        # Compose: walk through the transducer from every character at once. Behind each word stands a character that no arc takes.
        taken = np.full(size + count, self.numbers[0x10FFFF], np.int32)
        taken[place] = self.numbers[chars]
        at, state, arcs = place, np.zeros(size, np.int32), []
        for k in range(int(lengths.max(initial=0))):
            slot = self.offset[state] + taken[at + k]
            known = self.owner[slot] == state
            if k == 0:
                piece = np.where(known, self.accepted[self.target[slot]], -1)
                arcs.append((place, place + 1, np.where(piece < 0, UNKNOWN - chars, piece)))
            at, state = at[known], self.target[slot[known]]
            if not len(at):
                break
            if k:
                piece = self.accepted[state]
                written = piece >= 0
                arcs.append((at[written], at[written] + k + 1, piece[written]))
        start, end, piece = (np.concatenate([a[k] for a in arcs] or [np.zeros(0, np.int32)]) for k in range(3))

        # Relax the arcs in the order of the places they lead to, counted from the beginning of the word.
        word_of = np.repeat(np.arange(count, dtype=np.int32), lengths + 1)
        depth = end - begins[word_of[start]]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        last, came = np.full(size + count, UNREACHED, np.int32), np.zeros(size + count, np.int32)
        last[begins] = BEGIN
        for some in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            before, next_ = last[start[some]], piece[some]
            open_ = before != UNREACHED
            both = np.flatnonzero((before >= 0) & (next_ >= 0))
            open_[both] = self.follows(before[both], next_[both])
            some = some[open_]
            last[end[some]], came[end[some]] = piece[some], start[some]

        # Go back along the paths from the ends of all words.
        here, path = ends + np.arange(count, dtype=np.int32), []
        while len(here):
            path.append(here)
            here = came[here]
            here = here[last[here] != BEGIN]
        places = np.sort(np.concatenate(path or [here]))
        ids = last[places]
        counts = np.bincount(word_of[places], minlength=count)
        cuts = np.concatenate([[0], np.cumsum(counts)])
        data = ids.tobytes()
        out = [data[4 * a:4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        for word in np.unique(np.searchsorted(cuts, np.flatnonzero(ids < 0), "right") - 1).tolist():
            spelled = [i for p in ids[cuts[word]:cuts[word + 1]].tolist()
                       for i in ((p,) if p >= 0 else (self.bytes[b] for b in chr(UNKNOWN - p).encode("utf-8", "surrogatepass")))]
            out[word] = np.array(spelled, np.int32).tobytes()
        return out

    def _blank_run(self, count: int) -> list[int]:
        """The pieces of a run of blanks, merged from the left as far as pieces go."""
        lengths: list[int] = []
        for _ in range(count):
            lengths.append(1)
            while len(lengths) > 1 and lengths[-2] + lengths[-1] in self.blanks:
                lengths[-2:] = [lengths[-2] + lengths[-1]]
        return [self.blanks[n] for n in lengths]

    def _learn(self, words: set[str]) -> None:
        """Remember the pieces of new words."""
        spaced = [w for w in words if w.startswith(SPACE * 2)]
        plain = [*words.difference(spaced).union(w.lstrip(SPACE) and SPACE + w.lstrip(SPACE) or SPACE for w in spaced)]
        self.known.update(zip(plain, self.paths(plain), strict=True))
        for word in spaced:
            rest = word.lstrip(SPACE)
            blanks = len(word) - len(rest)
            ids = np.frombuffer(self.known[SPACE + rest], np.int32).tolist()
            run = self._blank_run(blanks) + ids[1:] if ids[0] == self.blanks[1] else self._blank_run(blanks - 1) + ids
            self.known[word] = np.array(run, np.int32).tobytes()
        self.held += sum(map(len, words)) + 16 * len(words)


    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Piece ids of some texts, as bytes of 32-bit integers; none for an empty text."""
        words = [WORD.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(new)
        return (b"".join(map(self.known.__getitem__, w)) for w in words)

    def decode(self, lists: pa.ListArray) -> Iterator[str]:
        """The text of each list of piece ids; bytes that aren't UTF-8 become replacement characters."""
        spelled = self.output.take(lists.flatten())
        _, offsets, data = spelled.buffers()
        ends = np.frombuffer(offsets, np.int32)[spelled.offset:]
        at = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        for a, b in zip(ends[at[:-1]].tolist(), ends[at[1:]].tolist(), strict=True):
            text = bytes(data[a:b]).decode("utf-8", "replace").replace(SPACE, " ") if b > a else ""
            yield text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model, compiled once in each Python worker."""
    return Transducer(model)


def encoded(texts: pa.Array, transducer: Transducer) -> pa.ListArray:
    """The piece ids of each text; null for a null text."""
    ids, lengths, waiting, size = bytearray(), [0], [], 0
    for number, text in enumerate(texts, 1):
        waiting.append(text.as_py() or "")
        size += len(waiting[-1])
        if size > AT_ONCE or number == len(texts):
            for found in transducer.encode(waiting):
                ids += found
                lengths.append(len(found) // 4)
            waiting, size = [], 0
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.frombuffer(ids, np.int32)), mask=texts.is_null())


def encode_pieces(text: Column, model: bytes) -> Column:
    """An array of piece ids for each text; null for a null text."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return encoded(texts, compiled(model))

    return encode(text)


def encode_and_compare(text: Column, model: bytes) -> Column:
    """Struct of a text's piece ids and whether decoding gives the text back, both null for a null text."""

    @F.arrow_udf(T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())]))
    def encode(texts: pa.Array) -> pa.Array:
        ids = encoded(texts, compiled(model))
        same = [t.as_py() == back if t.is_valid else None for t, back in zip(texts, compiled(model).decode(ids), strict=True)]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["token_ids", "restored"])

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null for null."""

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        texts = compiled(model).decode(lists)
        return pa.array((t if known else None for t, known in zip(texts, lists.is_valid().to_pylist(), strict=True)), pa.string())

    return decode(ids)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, read by Spark from wherever it lies."""
    found = spark.read.format("binaryFile").load(path).select("content").first()
    return bytes(found["content"])


def tokenize(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens, token_ids and restored of every document.

    ``restored`` tells whether decoding gives the text back, which holds unless
    the text has the character U+2581 that pieces write for a space. A null text
    has null ids and restored, and no tokens.
    """
    found = documents.select("doc_id", encode_and_compare(F.col("text"), model).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids", "restored")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids; see :func:`tokenize`. The model is by default the one in the folder TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return tokenize(documents, read_model(spark, model_path or default_model()))


def default_model() -> str:
    """The byte-pair model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
