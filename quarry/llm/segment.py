"""Sampled SentencePiece segmentations without replacement, and decoding.

A text's possible segmentations form a lattice: every vocabulary piece that
matches at a position is an edge.  Each sample must be a different path, drawn
with the right probability given the ones before.  This is a search with
Gumbel noise: a set of paths has a perturbed score whose maximum is drawn from
its total probability, so the set can be scored without listing its paths.
The search keeps such sets in order, opens the best one, follows it down to a
complete path, and puts back the sets that it branched off.  The first k paths
are a sample of size k without replacement, and the score of the best set left
over gives the chance with which each of them was included.

Numpy does each step for all texts of a slice at once.  Pieces never cross
from a word into the next space, so each distinct word's lattice is built once
per slice.  Random numbers are hashes of the row key and the place in the
text, so a row gets the same samples wherever it is processed.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
AFTER_SPACE = re.compile(r" ( *[^ ]+| *\Z)")
SLICE_CHARS = 400_000
TABLE_BITS = 20
NONE = np.iinfo(np.int32).min


def load_model(path: str) -> bytes:
    """The model file as bytes, which tasks then get with their code."""
    return sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto()


def _mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 hash of unsigned 64-bit integers."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _uniform(*parts) -> np.ndarray:
    """Numbers strictly between 0 and 1 from hashed integers."""
    x = np.uint64(0)
    for p in parts:
        x = _mix(x ^ np.asarray(p).astype(np.uint64))
    return ((x >> np.uint64(12)).astype(float) + 0.5) / 2.0 ** 52


class Vocabulary:
    """Pieces as a hashed prefix tree, with their assumed probabilities.

    The model file orders pieces by how early they were merged, which follows
    how common they are; their probabilities are taken to fall with rank as in
    Zipf's law.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        texts = [sp.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.zeros(256, np.int32)
        self.raw = [b""] * self.size
        nodes, edges, self.piece_at = {"": 0}, {}, [NONE]
        for i, text in enumerate(texts):
            if sp.is_byte(i):
                self.byte_ids[int(text[3:5], 16)] = i
                self.raw[i] = bytes([int(text[3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                if re.search(f"[^{SPACE}]{SPACE}", text):
                    raise ValueError("pieces that go on after a word's end are not supported")
                self.raw[i] = text.replace(SPACE, " ").encode()
                for n in range(1, len(text) + 1):
                    if text[:n] not in nodes:
                        nodes[text[:n]] = len(nodes)
                        self.piece_at.append(NONE)
                        edges[nodes[text[:n - 1]] << 21 | ord(text[n - 1])] = nodes[text[:n]]
                self.piece_at[nodes[text]] = i
        self.piece_at = np.array(self.piece_at, np.int64)
        self.longest = max(map(len, nodes))
        self.keys, self.next = np.full(1 << TABLE_BITS, -1), np.zeros(1 << TABLE_BITS, np.int64)
        for key, node in edges.items():
            slot = int(self._slot(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.next[slot] = key, node
        self.chance = np.append(1 / (np.arange(self.size) + 3.0), 0)
        self.chance /= self.chance.sum()

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The tree node after one more character, or -1."""
        key = node << 21 | char
        slot = self._slot(key)
        held = self.keys[slot]
        out = np.where(held == key, self.next[slot], -1)
        open_ = np.flatnonzero((held != key) & (held >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            held = self.keys[slot[open_]]
            hit = held == key[open_]
            out[open_[hit]] = self.next[slot[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return out


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Edges of many words; ``piece[n - 1, i]`` is the piece of n characters that starts at position i.

    Words are numbered by falling length and positions are grouped by how many
    characters of their word are left.  Each group then holds the first words
    in order, so sums over all words read and write whole stretches of memory.
    ``chance`` is the probability of taking an edge when paths are drawn by
    their total probability.  ``upto`` has its running sum over n, one row for
    each position, filled up to a power of two for a search by halves.
    """

    def __init__(self, vocab: Vocabulary, words: list[str]):
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array(list(map(len, words)))
        by_size = np.argsort(-sizes, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[by_size] = np.arange(len(words))
        # How many words have at least 0, 1, 2, ... characters, and where their positions start.
        self.count = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        self.group = np.cumsum(self.count) - self.count
        self.start = self.group[sizes] + rank
        self.left = np.repeat(np.arange(len(self.count)), self.count)
        chars = np.zeros(len(self.left), np.int64)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        chars[self.group[left] + np.repeat(rank, sizes)] = text

        at = np.arange(len(words), len(chars))
        end, node, found = at, np.zeros(len(at), np.int64), []
        while len(at):
            node = vocab.step(node, chars[end])
            ok = np.flatnonzero(node >= 0)
            at, node, end = at[ok], node[ok], self.after(end[ok], 1)
            found.append((at, vocab.piece_at[node]))
            on = np.flatnonzero(end >= len(words))
            at, node, end = at[on], node[on], end[on]
        width = max((n for n, (_, p) in enumerate(found, 1) if len(p) and p.max() >= 0), default=1)
        self.piece = np.full((width, len(chars)), NONE, np.int32)
        weight = np.zeros((width, len(chars)))
        for n, (at, ids) in enumerate(found[:width]):
            self.piece[n, at] = ids
            weight[n, at] = vocab.chance[np.maximum(ids, -1)]  # the last entry stands for no piece
        # A character without a piece of its own is written as its UTF-8 bytes.
        alone = len(words) + np.flatnonzero(self.piece[0, len(words):] == NONE)
        code = chars[alone]
        self.piece[0, alone] = np.where(code < 128, vocab.byte_ids[np.minimum(code, 127)], -code)
        n_bytes = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        weight[0, alone] = float(vocab.size) ** -n_bytes
        self._sum_up(weight)

    def after(self, at: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """The positions ``n`` characters further on in the same words."""
        left = self.left[at]
        return at - self.group[left] + self.group[left - n]

    def _sum_up(self, weight: np.ndarray) -> None:
        """Add up path probabilities from the end of each word to its start.

        Only ratios within a word matter, so sums that leave the comfortable
        range are scaled back together with the following ones that they are
        compared with.
        """
        width = len(weight)
        total = np.ones(weight.shape[1])
        group, count = self.group.tolist(), self.count.tolist()
        for left in range(1, len(count)):
            here = slice(group[left], group[left] + count[left])
            share = weight[:min(left, width), here]
            for e, row in enumerate(share, 1):
                row *= total[group[left - e]:group[left - e] + count[left]]
            part = share.sum(axis=0)
            share /= part
            total[here] = part
            if left >= width:
                far = np.flatnonzero((part < 1e-100) | (part > 1e100))
                if len(far):
                    total[self.group[left - width:left + 1, None] + far] /= part[far]
        self.chance = weight
        self.upto = np.ones((weight.shape[1], 1 << (width - 1).bit_length()), np.float32)
        longer = np.zeros(weight.shape[1])
        for n in range(width - 1, 0, -1):
            longer += weight[n]
            # Rounding the longer pieces' share first gives exactly 0 or 1 where only one side has edges.
            self.upto[:, n - 1] = 1 - longer.astype(np.float32)

    def walk(self, at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a path from each position to its word's end.

        Returns, in order, the index into ``at``, the position and the piece
        length of every edge taken.
        """
        who, steps = np.arange(len(at)), []
        left = self.left[at]
        rank = at - self.group[left]
        bounds = self.upto.ravel()
        while len(who):
            u = _uniform(key + np.uint64(len(steps)))
            row = at * self.upto.shape[1]
            n = np.zeros(len(at), np.int64)
            half = self.upto.shape[1] >> 1
            while half:
                n += half * (u >= bounds[row + n + (half - 1)])
                half >>= 1
            n += 1
            steps.append((who, at, n))
            left = left - n
            on = np.flatnonzero(left)
            who, key, left, rank = who[on], key[on], left[on], rank[on]
            at = self.group[left] + rank
        if not steps:
            return (np.zeros(0, np.int64),) * 3
        who, at, n = (np.concatenate(s) for s in zip(*steps))
        order = np.argsort(who, kind="stable")
        return who[order], at[order], n[order]


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start[i] .. start[i] + sizes[i] - 1`` for every i, one after another."""
    shift = np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
    return shift + np.arange(sizes.sum())


def _gumbel_below(mass: np.ndarray, top: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The perturbed score of sets with log probability ``mass``, given that it is below ``top``."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        return np.where(mass > -np.inf, mass - np.log(np.exp(mass - top) - np.log(u)), -np.inf)


def _free(lattice: Lattice, at: np.ndarray, barred: np.ndarray) -> np.ndarray:
    """The chances of the edges at each position, without the barred ones."""
    edges = np.arange(len(lattice.chance))[:, None]
    return np.where(barred >> edges & 1, 0, lattice.chance[:, at])


class _Paths:
    """Complete paths, one per text, and the sets of other paths that branch off at each of their edges."""

    def __init__(self, lattice, text, at, n, word, barred, first, top, seed, draw):
        self.text, self.at, self.n, self.word = text, at, n, word
        self.count = np.bincount(text, minlength=len(top))
        self.start = np.cumsum(self.count) - self.count
        taken = lattice.chance[n - 1, at]
        step = np.log(taken)
        run = np.cumsum(step)
        base = np.concatenate([[0.0], run])[self.start]
        self.score = np.concatenate([[0.0], run])[self.start + self.count] - base
        self.barred = barred | (1 << (n - 1))
        self.set_score = np.full(len(at), -np.inf)
        before = run - step - base[text]
        # Edges before the branching point are shared with an older path, which keeps their sets.
        place = np.arange(len(at)) - self.start[text]
        mine = place >= first[text]
        # Noise adds less than 37, so sets far less likely than the best one found need no score.
        near = mine & (before > -60)
        self._score_sets(lattice, np.flatnonzero(near), taken, before, place, barred, top, seed, draw)
        short = self.best()[0] < -60 + 37
        self._score_sets(lattice, np.flatnonzero(mine & ~near & short[text]), taken, before, place, barred, top, seed, draw)

    def _score_sets(self, lattice, some, taken, before, place, barred, top, seed, draw):
        """Perturbed scores of the sets that branch off at the edges ``some``."""
        at, text, taken = self.at[some], self.text[some], taken[some]
        other = 1.0 - taken
        # Where very little is left, or more than one edge is barred, add up what remains.
        sum_up = np.flatnonzero((taken > 1 - 1e-9) & (taken < 1) | (barred[some] > 0))
        other[sum_up] = _free(lattice, at[sum_up], self.barred[some[sum_up]]).sum(axis=0)
        with np.errstate(divide="ignore"):
            mass = before[some] + np.log(other)
        self.set_score[some] = _gumbel_below(mass, top[text], _uniform(seed[text], draw, 1, place[some]))

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text the score and index of the best set."""
        top, index = np.full(len(self.count), -np.inf), np.zeros(len(self.count), np.int64)
        some = np.flatnonzero(self.count)
        if len(some):
            top[some] = np.maximum.reduceat(self.set_score, self.start[some])
            hits = np.flatnonzero(self.set_score == top[self.text])
            index[self.text[hits[::-1]]] = hits[::-1]
        return top, index


def sample_paths(lattice: Lattice, words: np.ndarray, n_words: np.ndarray, seed: np.ndarray, k: int):
    """Yield up to ``k`` rounds of ``(texts, paths)``, then the score of the best set left per text.

    ``words`` holds the word numbers of all texts in order, ``n_words`` how
    many each text has.  In later rounds only texts with another segmentation
    take part.
    """
    texts = np.arange(len(n_words))
    offset = np.cumsum(n_words) - n_words
    text_of = np.repeat(texts, n_words)
    place = np.arange(len(words)) - offset[text_of]

    def draw_from(at, word, draw):
        who, at, n = lattice.walk(at, _mix(seed[text_of[word]] ^ _mix((place[word] << 8 | draw).astype(np.uint64))))
        return at, n, word[who]

    at, n, word = draw_from(lattice.start[words], np.arange(len(words)), 0)
    top = -np.log(-np.log(_uniform(seed, 0, 0)))
    none = np.zeros(len(texts), np.int64)
    found = [_Paths(lattice, text_of[word], at, n, word, np.zeros(len(at), np.int64), none, top, seed, 0)]
    yield texts, found[0]
    for draw in range(1, k + 1):
        score, index = (np.stack(x) for x in zip(*(p.best() for p in found)))
        source = np.argmax(score, axis=0)
        top = score[source, texts]
        if draw == k:
            yield top
            return
        kept, branch = [], []
        for s, path in enumerate(found):
            mine = np.flatnonzero((source == s) & (top > -np.inf))
            edge = index[s][mine]
            before = _ranges(path.start[mine], edge - path.start[mine])
            kept.append((path.at[before], path.n[before], path.word[before], np.zeros(len(before), np.int64)))
            upto = np.cumsum(_free(lattice, path.at[edge], path.barred[edge]), axis=0)
            n = (_uniform(seed[mine], draw, 2) * upto[-1] >= upto[:-1]).sum(axis=0) + 1
            branch.append((path.at[edge], n, path.word[edge], path.barred[edge]))
            path.set_score[edge] = -np.inf
        at, n, word, barred = (np.concatenate(b) for b in zip(*branch))
        onward = lattice.after(at, n)
        inside = lattice.left[onward] > 0
        rest = _ranges(word + 1, offset[text_of[word]] + n_words[text_of[word]] - word - 1)
        fresh_word = np.concatenate([word[inside], rest])
        fresh = draw_from(np.concatenate([onward[inside], lattice.start[words[rest]]]), fresh_word, draw)
        parts = [*kept, (at, n, word, barred), (*fresh, np.zeros(len(fresh[0]), np.int64))]
        first = np.zeros(len(texts), np.int64)
        shared = np.concatenate([p[2] for p in kept])
        first[:] = np.bincount(text_of[shared], minlength=len(texts))
        at, n, word, barred = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(word, kind="stable")  # within a word the parts are in order
        at, n, word, barred = at[order], n[order], word[order], barred[order]
        found.append(_Paths(lattice, text_of[word], at, n, word, barred, first, top, seed, draw))
        yield np.flatnonzero(top > -np.inf), found[-1]


def _with_bytes(vocab: Vocabulary, pieces: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece (negative code points) by the pieces of their bytes."""
    if not len(pieces) or pieces.min() >= 0:
        return pieces, text
    codes, which = np.unique(np.minimum(pieces, 0), return_inverse=True)
    spelt = [chr(-c).encode("utf-8", "surrogatepass") if c else b"\0" for c in codes.tolist()]
    table = np.array([[*vocab.byte_ids[list(s)], *[0] * (4 - len(s))] for s in spelt])
    sizes = np.array(list(map(len, spelt)))[which]
    inner = _ranges(np.zeros(len(sizes), np.int64), sizes)
    which, plain = np.repeat(which, sizes), np.repeat(pieces, sizes)
    return np.where(plain < 0, table[which, inner], plain), np.repeat(text, sizes)


def _words(text: str) -> list[str]:
    """The text cut at spaces; of several in a row, all but the first stay with the next word."""
    text = text.replace(SPACE, " ")
    return AFTER_SPACE.findall(" " + text) if "  " in text else text.split(" ")


def sample_slice(vocab: Vocabulary, keys: list, texts: list[str | None], k: int, seed: int) -> Iterator[tuple]:
    """``row, rank, piece ids, log probability, log inclusion probability`` of up to k samples per text."""
    index: dict[str, int] = defaultdict(count().__next__)
    words, n_words = [], []
    for text in texts:
        found = _words(text) if text else []
        words.extend(map(index.__getitem__, found))
        n_words.append(len(found))
    n_words = np.array(n_words)
    for row in np.flatnonzero(n_words == 0).tolist():
        yield row, 1, np.zeros(0, np.int32), 0.0, 0.0
    some = np.flatnonzero(n_words)
    if not len(some):
        return
    lattice = Lattice(vocab, [SPACE + w.replace(" ", SPACE) for w in index])
    seeds = np.array([xxhash.xxh64_intdigest(str(keys[r]).encode(), seed) for r in some], np.uint64)
    *rounds, left = sample_paths(lattice, np.array(words), n_words[some], seeds, k)
    for rank, (members, path) in enumerate(rounds, 1):
        ids, text = _with_bytes(vocab, lattice.piece[path.n - 1, path.at], path.text)
        ends = np.searchsorted(text, np.arange(len(some)), "right")
        starts = np.searchsorted(text, np.arange(len(some)))
        with np.errstate(over="ignore", divide="ignore"):
            gap = path.score - left
            chance = np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(gap))))
        for m in members.tolist():
            yield int(some[m]), rank, ids[starts[m]:ends[m]], float(path.score[m]), float(chance[m])


def _digests(pieces: pa.ListArray, raw: pa.Array) -> pa.Array:
    """SHA-256 of each row's decoded text, which starts after the space mark that every text gets."""
    texts = pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, raw.take(pieces.values)), b"")
    return pa.array([hashlib.sha256(t.as_py()[1:]).hexdigest() for t in texts], pa.string())


def sample_segmentations(docs: DataFrame, model: bytes, k: int = 2, seed: int = 0, id_col: str = "doc_id",
                         text_col: str = "text", digest_col: str | None = None) -> DataFrame:
    """``id_col, rank, pieces, log_prob, log_inclusion``: up to ``k`` distinct segmentations per row.

    Ranks start at 1.  ``log_prob`` is the segmentation's log probability and
    ``log_inclusion`` the log of the chance that it is among the k, given the
    threshold that the search ended with; weighting samples by its inverse
    gives unbiased sums.  A text with fewer than k segmentations yields all of
    them.  A null or empty text has one, without pieces.  Rows with equal ids
    and texts get equal samples.  With ``digest_col``, the pieces are decoded
    again and that column has the SHA-256 digest of the text they give.
    """
    schema = StructType([docs.schema[id_col], StructField("rank", IntegerType()),
                         StructField("pieces", ArrayType(IntegerType())), StructField("log_prob", DoubleType()),
                         StructField("log_inclusion", DoubleType()),
                         *([StructField(digest_col, StringType())] if digest_col else [])])

    def run(batches):
        vocab = vocabulary(model)
        raw = pa.array(vocab.raw, pa.binary())
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            ends = np.cumsum([len(t or "") for t in texts]) // SLICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for a, z in zip(cuts, cuts[1:]):
                found = list(sample_slice(vocab, keys[a:z].to_pylist(), texts[a:z], k, seed))
                if not found:
                    continue
                row, rank, pieces, score, chance = zip(*found)
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, pieces)]).astype(np.int32),
                                                 np.concatenate(pieces).astype(np.int32))
                yield pa.record_batch([keys.take(pa.array([a + r for r in row])), pa.array(rank, pa.int32()), lists,
                                       pa.array(score, pa.float64()), pa.array(chance, pa.float64()),
                                       *([_digests(lists, raw)] if digest_col else [])], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode(rows: DataFrame, model: bytes, id_cols: list[str], pieces_col: str = "pieces") -> DataFrame:
    """``id_cols, text``: the text of each row's pieces.

    Every segmentation of a text decodes to that text, except that the
    vocabulary's own space mark (U+2581) comes back as a space.  Null pieces
    give null.
    """
    def run(batches):
        raw = vocabulary(model).raw
        for batch in batches:
            texts = [None if p is None else b"".join([raw[i] for i in p]).decode("utf-8", "replace")[1:]
                     for p in batch.column(len(id_cols)).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], [*id_cols, "text"])

    schema = StructType([*(rows.schema[c] for c in id_cols), StructField("text", StringType())])
    return rows.select(*id_cols, F.col(pieces_col)).mapInArrow(run, schema)
