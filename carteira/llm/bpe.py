"""Byte-pair encoding and decoding by speculation and verification.

For each word the longest vocabulary entries that fit, taken from left to
right, are proposed as its tokens.  A proposal is the word's true encoding
exactly when every token encodes to itself and no adjacent pair would have
been merged across its seam, which one array computation decides for all pairs
at once.  Only words that fail are merged pair by pair.

The tokenizer is described by the JSON text of a ``tokenizers`` file with a
byte-level split, a word-end suffix and no decoder (tokens are then decoded
as themselves, joined by blanks).  That library serves here for its text
normaliser and for splitting words in unusual scripts.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, repeat
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carteira.llm import text as tx

# Pieces of words whose tokens a worker remembers between batches, and those that stay when there are more:
# the first ones, as common words come early.
CACHED_PIECES, KEPT_PIECES = 200_000, 60_000
# Text handled per array step, and so the size of an output batch.
BATCH_BYTES = 2 << 20
# Letters of the pieces that are merged together as one matrix.
MATRIX_WIDTHS = (8, 16, 32)

# The split pattern that plain words follow here: endings, letters, single digits, signs.
_PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same over byte letters, where every letter above ASCII belongs to a word.
_PIECES = re.compile("\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00a1-\u0200]+|[0-9]|[^\\sa-z0-9\u00a1-\u0200]+")
# Marks a word's end in the search for longest matches.
_END = "\r"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts to the ids that the described tokenizer gives them."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        vocabulary: dict[str, int] = model["model"]["vocab"]
        self.vocabulary, self.suffix = vocabulary, model["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.plain = json.dumps(_PLAIN_SPLIT) in spec
        # The library only normalises and splits here, so it needs no vocabulary of its own.
        without = model["model"] | {"vocab": {}, "merges": []}
        self.library = Tokenizer.from_str(json.dumps(model | {"model": without, "added_tokens": [], "post_processor": None}))

        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.names = np.full(self.size, "", dtype=object)
        for name, i in [*vocabulary.items(), *self.special.items()]:
            self.names[i] = name

        # Rule k merges left + right into made[k]; a token's age is its rule, -1 for a single letter.
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        left, right, self.made = (np.array([vocabulary[x] for x in side]) for side in (*zip(*pairs), map("".join, pairs)))
        self.never = len(pairs)
        self.age = np.full(self.size, -1)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.age[self.made], self.left[self.made], self.right[self.made] = np.arange(self.never), left, right
        self.pair_ranks = np.argsort(left * self.size + right)
        self.pair_keys = (left * self.size + right)[self.pair_ranks]

        letters = _byte_letters()
        self.letters = np.array([ord(letters[b]) for b in range(256)], dtype="<u2")
        self.letters[10] = 10  # separates words
        self.inner, self.last = np.zeros(512, np.int64), np.zeros(512, np.int64)
        for letter in letters.values():
            self.inner[ord(letter)], self.last[ord(letter)] = vocabulary[letter], vocabulary[letter + self.suffix]

        self.search = ahocorasick.Automaton()
        for name, i in vocabulary.items():
            if name not in self.special:
                ends = name.endswith(self.suffix) and len(name) > len(self.suffix)
                self.search.add_word(name[: -len(self.suffix)] + _END if ends else name, i)
        self.search.add_word(_END, -1)  # left over: no token ends the word here
        self.search.add_word("\n", -2)
        self.search.make_automaton()
        self.sound = np.zeros(self.size, dtype=np.int8)  # 1: the token's own text encodes to it alone, -1: it doesn't
        self.known: dict[str, int] = {"\n": 0}
        self.pool, self.sizes = np.zeros(0, np.int32), np.zeros(1, np.int32)

    def forget(self) -> None:
        self.known = dict(islice(self.known.items(), KEPT_PIECES))
        self.sizes = self.sizes[: len(self.known)].copy()
        self.pool = self.pool[: self.sizes.sum()].copy()

    # -- merging -------------------------------------------------------------

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rule that merges each pair, or ``never``."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), self.never - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.never)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each adjacent pair (a, b) stays as it is when the text of both is merged.

        Walks back through the merges that made both tokens, latest first.  Two
        tokens that touched the seam at one time would have been merged if their
        rule comes before the rules that consumed them.
        """
        fine = np.ones(len(a), dtype=bool)
        rows = np.arange(len(a))
        end_a = end_b = np.full(len(a), self.never)
        while len(rows):
            rank = self.ranks(a, b)
            # At equal rank the left one of two overlapping merges comes first.
            clash = (rank < self.never) & (rank < end_a) & (rank <= end_b)
            fine[rows[clash]] = False
            age_a, age_b = self.age[a], self.age[b]
            go = ~clash & ((age_a >= 0) | (age_b >= 0))
            rows, a, b, end_a, end_b, age_a, age_b = (x[go] for x in (rows, a, b, end_a, end_b, age_a, age_b))
            undo_a = age_a > age_b
            end_a, end_b = np.where(undo_a, age_a, end_a), np.where(undo_a, end_b, age_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def merge_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Exact merging of many short words at once; -1 fills the rows of the matrix.

        Each step applies, in every word, the earliest rule at its leftmost place.
        """
        count, width = tokens.shape
        columns, out = np.arange(width), np.full_like(tokens, -1)
        ranks = np.full(tokens.shape, self.never)
        ranks[:, :-1] = np.where(tokens[:, 1:] >= 0, self.ranks(tokens[:, :-1], tokens[:, 1:]), self.never)
        rows = np.arange(count)
        while len(rows):
            best = ranks.argmin(axis=1)
            rule = ranks[np.arange(len(rows)), best]
            ended = rule == self.never
            out[rows[ended]] = tokens[ended]
            rows, tokens, ranks, best, rule = (x[~ended] for x in (rows, tokens, ranks, best, rule))
            here = np.arange(len(rows))
            tokens[here, best] = self.made[rule]
            shift = np.minimum(columns + (columns > best[:, None]), width - 1)
            tokens, ranks = np.take_along_axis(tokens, shift, 1), np.take_along_axis(ranks, shift, 1)
            tokens[:, -1], ranks[:, -1] = -1, self.never
            for at in (best - 1, best):
                able = (at >= 0) & (at < width - 1)
                i, j = here[able], at[able]
                a, b = tokens[i, j], tokens[i, j + 1]
                ranks[i, j] = np.where(b >= 0, self.ranks(a, b), self.never)
        return out

    def merge_long(self, tokens: list[int]) -> list[int]:
        """Exact merging of one long word, with a queue of the pairs that a rule merges."""
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        end = len(tokens)
        first = self.ranks(np.array(tokens[:-1]), np.array(tokens[1:])).tolist()
        queue = [(rule, i, tokens[i], tokens[i + 1]) for i, rule in enumerate(first) if rule < self.never]
        heapq.heapify(queue)
        made = self.made
        while queue:
            rule, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= end or tokens[j] != b:
                continue  # one of the two has been merged since
            tokens[i], tokens[j] = int(made[rule]), -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < end:
                    a, b = tokens[x], tokens[after[x]]
                    rule = int(self.ranks(np.array([a]), np.array([b]))[0])
                    if rule < self.never:
                        heapq.heappush(queue, (rule, x, a, b))
        return [t for t in tokens if t >= 0]

    def merge(self, pieces: list[str], closed: bool = True) -> list[np.ndarray]:
        """Each piece merged exactly; ``closed`` ones end a word."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
        least, lengths = 0, np.fromiter(map(len, pieces), np.int64, len(pieces))
        for width in MATRIX_WIDTHS:
            chosen = np.flatnonzero((lengths > least) & (lengths <= width))
            least = width
            if len(chosen):
                text = "".join([pieces[i].ljust(width) for i in chosen.tolist()])
                codes = np.frombuffer(text.encode("utf-16-le"), "<u2").reshape(-1, width)
                size = lengths[chosen]
                tokens = np.where(np.arange(width) < size[:, None], self.inner[codes], -1)
                if closed:
                    tokens[np.arange(len(chosen)), size - 1] = self.last[codes[np.arange(len(chosen)), size - 1]]
                for i, row in zip(chosen.tolist(), self.merge_matrix(tokens)):
                    out[i] = row[row >= 0]
        for i in np.flatnonzero(lengths > least).tolist():
            codes = np.frombuffer(pieces[i].encode("utf-16-le"), "<u2")
            tokens = self.inner[codes]
            tokens[-1] = self.last[codes[-1]] if closed else tokens[-1]
            out[i] = np.array(self.merge_long(tokens.tolist()))
        return out

    # -- speculation and verification ----------------------------------------

    def all_sound(self, tokens: np.ndarray) -> np.ndarray:
        """Whether each token's own text encodes to that token alone."""
        new = np.unique(tokens[self.sound[tokens] == 0])
        for closed in (True, False):
            ends = np.array([self.names[t].endswith(self.suffix) for t in new.tolist()], dtype=bool)
            some = new[ends == closed].tolist()
            for t, merged in zip(some, self.merge([self.names[t].removesuffix(self.suffix) for t in some], closed)):
                self.sound[t] = 1 if merged.tolist() == [t] else -1
        return self.sound[tokens] > 0

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        if not pieces:
            return
        found = self.search.iter_long((_END + "\n").join(pieces) + _END + "\n")
        ids = np.fromiter(map(itemgetter(1), found), np.int64)
        stops = np.flatnonzero(ids == -2) - np.arange(len(pieces))
        ids = ids[ids != -2]
        owner = np.repeat(np.arange(len(pieces)), np.diff(stops, prepend=0))
        failed = np.zeros(len(pieces), dtype=bool)
        failed[owner[ids < 0]] = True
        ids, owner = ids[~failed[owner]], owner[~failed[owner]]
        failed[owner[~self.all_sound(ids)]] = True
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        fine = self.compatible(pairs // self.size, pairs % self.size)
        failed[owner[inside[~fine[where]]]] = True

        wrong = np.flatnonzero(failed)
        merged = self.merge([pieces[i] for i in wrong.tolist()])
        right = ~failed[owner]
        sizes = np.bincount(owner[right], minlength=len(pieces))
        sizes[wrong] = np.fromiter(map(len, merged), np.int64, len(merged))
        order = np.argsort(np.concatenate([owner[right], np.repeat(wrong, sizes[wrong])]), kind="stable")
        self.remember(pieces, np.concatenate([ids[right], *merged])[order], sizes)

    def remember(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.pool, self.sizes = np.append(self.pool, ids.astype(np.int32)), np.append(self.sizes, sizes.astype(np.int32))

    # -- words and texts -----------------------------------------------------

    def byte_letters(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-cased byte letters of line-separated words, and which words are plain.

        Plain words hold printable ASCII and the letters of Latin-1 only, which
        need no Unicode normalisation, and no special token.
        """
        before = np.append(np.uint8(0), data[:-1])
        latin = before == 0xC3
        odd = (data < 33) | (data == 127) | (data == 0xC2) | (data > 0xC3)
        odd[ends - 1] = False
        odd |= latin & ((data == 0x97) | (data == 0xB7)) | (before == 60) & (data == 124)
        upper = (data >= 65) & (data <= 90) | latin & (data >= 0x80) & (data <= 0x9E)
        plain = ~np.logical_or.reduceat(odd, np.append(0, ends[:-1]))
        return self.letters[np.where(upper, data + np.uint8(32), data)], plain & self.plain

    def split(self, words: np.ndarray, ends: np.ndarray) -> list[str]:
        """Byte-level pieces of line-separated words, as the tokenizer splits them, a line break after each word."""
        letters, plain = self.byte_letters(words, ends)
        if plain.all():
            return _PIECES.findall(letters.tobytes().decode("utf-16-le"))
        out, raw, begin = [], words.tobytes(), 0
        seams = np.flatnonzero(np.diff(plain, prepend=~plain[0], append=~plain[-1]))
        for i, j in zip(seams[:-1].tolist(), seams[1:].tolist()):
            end = int(ends[j - 1])
            if plain[i]:
                out += _PIECES.findall(letters[begin:end].tobytes().decode("utf-16-le"))
            else:
                for word in raw[begin : end - 1].decode().split("\n"):
                    for part in self.special_split.split(word) if self.special else [word]:
                        if part in self.special:
                            out.append("\n" + part)  # no other piece holds a line break and more
                        elif part:
                            normal = self.library.normalizer.normalize_str(part)
                            out += [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
                    out.append("\n")
            begin = end
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows' texts one after another, and where each row's ids begin (n + 1 values)."""
        hashes, rows = tx.word_hashes(data, offsets)
        if not len(hashes):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        _, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        begins, ends = tx.word_spans(data, offsets)
        sizes = (ends - begins)[first] + 1
        at, ends = tx.gather(begins[first], sizes)
        words = data[np.minimum(at, len(data) - 1)]
        words[ends[1:] - 1] = 10

        pieces = self.split(words, ends[1:])
        if len(self.known) > CACHED_PIECES:
            self.forget()
        used = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(used < 0)
        missing = [pieces[i] for i in unknown.tolist()]
        new = list(dict.fromkeys(missing))
        special = [p for p in new if p[0] == "\n"]
        self.learn([p for p in new if p[0] != "\n"] if special else new)
        self.remember(special, np.array([self.special[p[1:]] for p in special], np.int64), np.ones(len(special), np.int64))
        used[unknown] = np.fromiter(map(self.known.__getitem__, missing), np.int64, len(missing))

        pool, sizes = self.pool, self.sizes.astype(np.int64)
        at, ends = tx.gather((np.cumsum(sizes) - sizes)[used], sizes[used])
        of_words, ids = np.append(0, ends[np.flatnonzero(used == 0) + 1]), pool[at]
        at, ends = tx.gather(of_words[where], np.diff(of_words)[where])
        return ids[at], ends[rows]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.names[ids].tolist())


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """One encoder for each worker process; its caches last over batches and tasks."""
    return Encoder(spec)


def encode_documents(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text, and the text that they decode to.

    Returns one row per input row: the id column, ``token_ids`` (array of int)
    and ``decoded``.  A null or blank text has no tokens and decodes to the
    empty string; a null id is kept.  Other columns are dropped.  Rows are
    encoded where they are read, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            data, offsets = tx.flat(batch.column(1))
            for i, j in tx.spans(offsets, BATCH_BYTES):
                ids, ends = own.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                texts = pa.array([own.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), lists, texts], ["id", "token_ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(encode, f"id {kind}, token_ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)
