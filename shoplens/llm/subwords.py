"""Subword encoding with a SentencePiece vocabulary, exact and sampled.

Besides the model's own encoding, a text gets several different segmentations
drawn without replacement, as used to make a language model robust to how words
are cut. A segmentation's chance is the product of its pieces' chances, which
follow Zipf's law in the order of the vocabulary, sharpened by a power.

Sampling is an A* search for the largest Gumbel-perturbed scores over the text's
lattice. A search node stands for all segmentations that agree up to one word and
avoid those already taken there; its bound is the largest perturbed score among
them, drawn directly. Taking the best node, completing it and putting back
what it leaves gives the samples in falling order.

Pieces never cross from one word into the next, so each word has its own lattice.
The searches of many texts run side by side and wait for each other's draws, so
that the lattices of all words they need are worked out together in arrays.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import kept_by_worker, read_corpus
from shoplens.session import ship_library

SPACE = "▁"
RUNS = re.compile(r" +[^ ]*")
#: Lattices are built for this many words at once.
LATTICES = 2_000
#: Below this, chances in a lattice are scaled up to stay clear of the smallest double.
TINY = 1e-250
#: A word whose other segmentations have less chance than this is drawn from without arrays, which is more exact.
RARE = 1e-6


class Vocabulary:
    """Pieces of a model with their chances, and the tree of their beginnings."""

    def __init__(self, content: bytes, power: float):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        model = self.model
        usable = [i for i in range(model.vocab_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        usable.sort(key=lambda i: -model.get_score(i))
        scale = math.log(sum(1 / r for r in range(1, len(usable) + 1)))
        self.chance = {model.id_to_piece(i): math.exp(-power * (math.log(r) + scale)) for r, i in enumerate(usable, 1)}
        self.ids = {model.id_to_piece(i): i for i in range(model.vocab_size())}
        #: Characters of each piece; the last entry is for characters spelled in bytes.
        self.lengths = np.array([len(model.id_to_piece(i)) for i in range(model.vocab_size())] + [1])
        #: UTF-8 bytes of each piece as the model decodes it within a text.
        own = model.decode([[self.ids[SPACE], i] for i in range(model.vocab_size())])
        self.spelling = pa.array([bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else text.encode()
                                  for i, text in enumerate(own)], pa.large_binary())
        self.least = math.exp(-power * (math.log(len(usable)) + scale))
        self.longest = max(map(len, self.chance))
        self.heads = {"": 0}
        for piece in self.chance:
            for n in range(1, len(piece) + 1):
                self.heads.setdefault(piece[:n], len(self.heads))
        #: UTF-8 bytes up to which no chance in a word's lattice can fall below TINY.
        self.short = int(math.log(TINY) / math.log(self.least)) - 1
        self.node_chance = np.array([self.chance.get(head, 0.0) for head in self.heads])
        self.node_id = np.array([self.ids.get(head, -1) for head in self.heads], np.int32)
        steps = [(self.heads[head[:-1]] << 21 | ord(head[-1]), node) for head, node in self.heads.items() if head]
        self.bits = max(len(steps) * 8, 2).bit_length()
        self.step_keys = np.full((1 << self.bits) + len(steps), -1, np.int64)
        self.step_nodes = np.zeros(len(self.step_keys), np.int32)
        for (key, node), slot in zip(steps, self._slots(np.array([k for k, _ in steps], np.int64)).tolist()):
            while self.step_keys[slot] >= 0:
                slot += 1
            self.step_keys[slot], self.step_nodes[slot] = key, node

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The node that each character leads to from each node; 0 where no piece goes on so."""
        keys = nodes.astype(np.int64) << 21 | chars
        slots = self._slots(keys)
        found = self.step_keys[slots]
        reached = np.where(found == keys, self.step_nodes[slots], 0)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] += 1
            found = self.step_keys[slots[open_]]
            same = found == keys[open_]
            reached[open_[same]] = self.step_nodes[slots[open_[same]]]
            open_ = open_[~same & (found >= 0)]
        return reached

    def gives_back(self, encoded: pa.ListArray, texts: Iterable[str]) -> list[bool]:
        """Whether each list of piece ids decodes to its text.

        Spellings in a row are compared with the text, less the space before it. Where they differ
        or the text starts with a space, the model decides.
        """
        spelling = self.spelling.take(encoded.values)
        content = spelling.buffers()[2].to_pybytes() if len(spelling) else b""
        upto = np.frombuffer(spelling.buffers()[1], np.int64)[encoded.offsets.to_numpy()].tolist()
        return [(text[:1] != " " and content[a + 1:b] == text.encode()) or self.model.decode(ids.tolist()) == text
                for text, ids, a, b in zip(texts, _lists(encoded), upto, upto[1:])]

    def numbers(self, word: str, path: tuple[int, ...]) -> list[int]:
        """Piece ids of a word cut at the ends in ``path``; ``~c`` for a character c spelled in bytes."""
        text = spelled(word)
        return [self.ids[text[a:b]] if text[a:b] in self.chance else ~ord(text[a]) for a, b in zip((0, *path), path)]


def spelled(word: str) -> str:
    return SPACE + word.replace(" ", SPACE)


class Word:
    """One word's lattice: ``edges[i]`` are the (end, chance) of pieces at i, ``best`` the ends of its likeliest pieces."""

    __slots__ = ("text", "edges", "best")

    def __init__(self, word: str, vocabulary: Vocabulary):
        text = self.text = spelled(word)
        size, chance, heads = len(text), vocabulary.chance, vocabulary.heads
        self.edges: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        mass, most, onward = [0.0] * size + [1.0], [0.0] * size + [1.0], [0] * size
        for i in range(size - 1, -1, -1):
            own, total, top = [], 0.0, 0.0
            for j in range(i + 1, min(size, i + vocabulary.longest) + 1):
                piece = text[i:j]
                p = chance.get(piece)
                if p:
                    weight = p * mass[j]
                    own.append((j, weight))
                    total += weight
                    if p * most[j] > top:
                        top, onward[i] = p * most[j], j
                elif piece not in heads:
                    break
            if not own:  # spelled in bytes
                p = vocabulary.least ** len(text[i].encode())
                total, top, onward[i] = p * mass[i + 1], p * most[i + 1], i + 1
                own.append((i + 1, total))
            self.edges[i] = [(j, weight / total) for j, weight in own]
            most[i], mass[i] = top, total
            if total < TINY:  # only ratios matter
                last = min(size, i + vocabulary.longest) + 1
                mass[i:last], most[i:last] = [m / total for m in mass[i:last]], [m / total for m in most[i:last]]
        at, best = 0, []
        while at < size:
            at = onward[at]
            best.append(at)
        self.best = tuple(best)

    def share(self, path: tuple[int, ...]) -> float:
        """The chance of one segmentation among all of the word."""
        at, total = 0, 1.0
        for end in path:
            total *= next(p for j, p in self.edges[at] if j == end)
            at = end
        return total

    def draw(self, random: np.random.Generator, taken: set[tuple[int, ...]]) -> tuple[int, ...]:
        """A segmentation other than those ``taken``, by its chance."""
        at, path = 0, []
        rest = {t: self.share(t) for t in taken}
        while at < len(self.text):
            weights = []
            for j, p in self.edges[at]:
                used = sum(s for t, s in rest.items() if t[len(path)] == j)
                weights.append(max(p - used, 0.0) if used < p * (1 - 1e-12) else 0.0)
            total = sum(weights)
            mark, pick = random.random() * total, 0
            while pick < len(weights) - 1 and (mark >= weights[pick] or not weights[pick]):
                mark -= weights[pick]
                pick += 1
            end, p = self.edges[at][pick]
            rest = {t: s / p for t, s in rest.items() if t[len(path)] == end}
            path.append(end)
            at = end
        return tuple(path)


class Lattices:
    """Lattices of many short words in arrays.

    ``weight[r, d - 1, w]`` is the summed chance of all ways to finish word w whose
    next piece starts r characters before its end and is d long; ``piece`` holds the
    piece's id, or ``~c`` for a character c spelled in bytes. Words are in order of
    falling length, so those that reach r are the first ones.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        texts = [spelled(word) for word in words]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        self.column = np.empty(len(order), np.int64)
        self.column[order] = np.arange(len(order))
        self.size = sizes[order]
        chars = np.frombuffer("".join([texts[i] + "\0" for i in order.tolist()]).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(order)), self.size)
        at = np.arange(len(word)) + word  # one mark after each word
        left = np.cumsum(self.size)[word] - np.arange(len(word))
        longest, count = int(self.size[0]), len(order)
        depth = min(vocabulary.longest, longest)
        self.weight = np.zeros((longest + 1, depth, count))
        self.piece = np.full((longest + 1, depth, count), -1, np.int32)
        self.most_onward = np.zeros((longest + 1, count), np.int64)
        bare = np.ones(len(word), bool)
        live, nodes = np.arange(len(word)), np.zeros(len(word), np.int32)
        for d in range(depth):
            live_at = at[live] + d
            nodes = vocabulary.step(nodes, chars[live_at])
            kept = (nodes > 0) & (left[live] > d)
            live, nodes = live[kept], nodes[kept]
            chance = vocabulary.node_chance[nodes]
            whole = np.flatnonzero(chance)
            ends = live[whole]
            bare[ends] = False
            self.weight[left[ends], d, word[ends]] = chance[whole]
            self.piece[left[ends], d, word[ends]] = vocabulary.node_id[nodes[whole]]
        for i in np.flatnonzero(bare).tolist():  # spelled in bytes
            self.weight[left[i], 0, word[i]] = vocabulary.least ** len(chr(chars[at[i]]).encode())
            self.piece[left[i], 0, word[i]] = ~chars[at[i]]
        mass, most = np.zeros((longest + 1, count)), np.zeros((longest + 1, count))
        mass[0] = most[0] = 1.0
        reach = np.searchsorted(-self.size, -np.arange(longest + 1), side="right")
        for r in range(1, longest + 1):
            n, d = reach[r], min(r, depth)
            own = self.weight[r, :d, :n]
            ways = own * most[r - d:r, :n][::-1]
            self.most_onward[r, :n] = ways.argmax(0)
            most[r, :n] = ways.max(0)
            own *= mass[r - d:r, :n][::-1]
            mass[r, :n] = own.sum(0)
        every = np.arange(count)
        self.share = np.minimum(most[self.size, every] / mass[self.size, every], 1.0)

    def follow(self, columns: np.ndarray, marks: np.ndarray | None = None):
        """Walk each word by its mark in [0, 1), or along its likeliest pieces.

        Segmentations share out [0, 1) by their chance. Returns where each one's part
        starts, its size, and per step the walks still going with their pieces.
        """
        left, start, share, steps = self.size[columns], np.zeros(len(columns)), np.ones(len(columns)), []
        going = np.arange(len(columns))
        while len(going):
            word, r = columns[going], left[going]
            upto = np.cumsum(self.weight[r, :, word], axis=1)
            total = upto[:, -1]
            if marks is None:
                pick = self.most_onward[r, word]
            else:
                aim = np.minimum(marks[going], 1 - 1e-15) * total
                pick = (upto > aim[:, None]).argmax(1)
            chosen = self.weight[r, pick, word]
            below = upto[np.arange(len(going)), pick] - chosen
            if marks is not None:
                marks[going] = np.clip((aim - below) / chosen, 0.0, 1.0)
            start[going] += share[going] * below / total
            share[going] *= chosen / total
            left[going] -= pick + 1
            steps.append((going, self.piece[r, pick, word]))
            going = going[left[going] > 0]
        return start, share, steps


def by_walk(steps: list, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all walks, one walk after the other, and how many each has."""
    walk = np.concatenate([np.zeros(0, np.int64), *(s[0] for s in steps)])
    pieces = np.concatenate([np.zeros(0, np.int32), *(s[1] for s in steps)])
    return pieces[np.argsort(walk, kind="stable")], np.bincount(walk, minlength=count)


class Batch:
    """The words of some texts, and every way of cutting them that the texts use, by number.

    Way w is how the model cuts word w, way w + len(words) its likeliest pieces;
    drawn ways follow. Each is a run of ``size`` pieces from ``start`` in ``pieces``.
    """

    def __init__(self, texts: Iterable[list[str]], vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        number: dict[str, int] = defaultdict(count().__next__)  # in the order in which words come up
        self.texts = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts]
        self.words = list(number)
        self.pieces, self.start, self.size, self.ways = [], [], [], 0
        own = vocabulary.model.encode(self.words, num_threads=1) if self.words else []
        if "" in number:
            own[number[""]] = [vocabulary.ids[SPACE]]
        self._add(np.fromiter(chain.from_iterable(own), np.int32), np.fromiter(map(len, own), np.int64, len(own)))
        del own
        self.short = np.array([len(word.encode()) < vocabulary.short for word in self.words], bool)
        self.shares = np.ones(len(self.words))
        order, pieces, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for chunk, lattices in self._lattices(np.flatnonzero(self.short)):
            self.shares[chunk] = lattices.share[lattices.column]
            found = by_walk(lattices.follow(lattices.column)[2], len(chunk))
            order, pieces, sizes = [*order, chunk], [*pieces, found[0]], [*sizes, found[1]]
        for w in np.flatnonzero(~self.short).tolist():
            word = Word(self.words[w], vocabulary)
            self.shares[w] = min(word.share(word.best), 1.0)
            ids = vocabulary.numbers(self.words[w], word.best)
            order, pieces, sizes = [*order, [w]], [*pieces, np.array(ids, np.int32)], [*sizes, [len(ids)]]
        self._add(np.concatenate(pieces), np.concatenate(sizes).astype(np.int64), np.concatenate(order).astype(np.int64))

    def _add(self, pieces: np.ndarray, sizes: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
        """Number new ways; the i-th of them comes in place ``order[i]``."""
        starts = np.cumsum(sizes) - sizes + sum(map(len, self.pieces))
        if order is not None:
            back = np.argsort(order)
            starts, sizes = starts[back], sizes[back]
        self.pieces.append(pieces)
        self.start.append(starts)
        self.size.append(sizes)
        self.ways += len(sizes)
        return np.arange(self.ways - len(sizes), self.ways)

    def _ends(self, way: int) -> tuple[int, ...]:
        """Where the pieces of a way end."""
        for starts, sizes, pieces in zip(self.start, self.size, self.pieces):
            if way < len(sizes):
                first = int(starts[way] - starts.min())
                return tuple(np.cumsum(self.vocabulary.lengths[np.maximum(pieces[first:first + sizes[way]], -1)]).tolist())
            way -= len(sizes)
        raise IndexError(way)

    def _lattices(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, Lattices]]:
        words = words[np.argsort([len(self.words[w]) for w in words.tolist()], kind="stable")]
        for start in range(0, len(words), LATTICES):
            chunk = words[start:start + LATTICES]
            yield chunk, Lattices([self.words[w] for w in chunk.tolist()], self.vocabulary)

    def draw(self, word: np.ndarray, mark: np.ndarray, taken: dict[int, frozenset]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word and mark in [0, 1): a way by its chance, other than the likeliest or those ``taken``.

        Gives its number, its chance and the chance of all ways left then.
        """
        number, chance = np.full(len(word), -1), np.zeros(len(word))
        plain = self.short[word] & (self.shares[word] < 1 - RARE)
        plain[list(taken)] = False
        which = np.flatnonzero(plain)
        place = np.full(len(self.words), -1)
        for chunk, lattices in self._lattices(np.unique(word[which])):
            place[chunk] = np.arange(len(chunk))
            mine = which[place[word[which]] >= 0]
            at = place[word[mine]]
            place[chunk] = -1
            best_start, best_share, _ = lattices.follow(lattices.column)
            aims = mark[mine] * (1 - best_share[at])
            aims += np.where(aims >= best_start[at], best_share[at], 0.0)
            start, share, steps = lattices.follow(lattices.column[at], aims)
            number[mine], chance[mine] = self._add(*by_walk(steps, len(mine))), share
            rounded = (abs(start - best_start[at]) < 1e-13) & (abs(share - best_share[at]) < 1e-9 * share)
            number[mine[rounded]] = -1  # fell back on the likeliest
        left = np.maximum(1 - self.shares[word] - chance, 0.0)
        ways, sizes, alone = [], [], np.flatnonzero(number < 0)
        for i in alone.tolist():
            lattice = Word(self.words[word[i]], self.vocabulary)
            used = {lattice.best if way < 0 else self._ends(way) for way in taken.get(i, (-1,))}
            path = lattice.draw(np.random.default_rng(int(mark[i] * 2**53)), used)
            chance[i] = lattice.share(path)
            left[i] = max(1 - sum(map(lattice.share, used)) - chance[i], 0.0)
            ways += self.vocabulary.numbers(self.words[word[i]], path)
            sizes.append(len(path))
        number[alone] = self._add(np.array(ways, np.int32), np.array(sizes, np.int64))
        return number, chance, left

    def joined(self, texts: list[np.ndarray]) -> pa.ListArray:
        """The piece ids of texts given as numbers of ways."""
        pieces, starts, sizes = map(np.concatenate, (self.pieces, self.start, self.size))
        used = np.concatenate([np.zeros(0, np.int64), *texts])
        own = sizes[used]
        upto = np.concatenate(([0], np.cumsum(own)))
        values = pieces[np.arange(upto[-1]) + np.repeat(starts[used] - upto[:-1], own)]
        offsets = upto[np.cumsum([0, *map(len, texts)])]
        spelled_out = np.flatnonzero(values < 0)
        if len(spelled_out):
            in_bytes = [[self.vocabulary.ids[f"<0x{b:02X}>"] for b in chr(~c).encode()] for c in values[spelled_out].tolist()]
            times = np.ones(len(values), np.int64)
            times[spelled_out] = [len(b) for b in in_bytes]
            values, offsets = np.repeat(values, times), np.concatenate(([0], np.cumsum(times)))[offsets]
            values[values < 0] = list(chain.from_iterable(in_bytes))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def words_of(text: str) -> list[str]:
    """The text's words, each without the space before it; further spaces stay with the word they precede."""
    words = text.split(" ")
    return [run[1:] for run in RUNS.findall(" " + text)] if "" in words else words


def sample(words: np.ndarray, shares: np.ndarray, count: int, random: np.random.Generator) -> Generator[tuple, tuple, list[dict]]:
    """``count`` different segmentations by Gumbel top-k, best perturbed score first; fewer if there are no more.

    ``shares`` are the chances of each word's likeliest pieces. Yields the draws it
    needs: words, marks, and the ways already taken for the first of them.
    """
    queue = [(-float(random.gumbel()), 0, 0, {}, frozenset())]  # bound, tie-break, word, changes before it, taken at it
    made, found = 1, []
    while queue and len(found) < count:
        bound, _, at, changes, taken = heapq.heappop(queue)
        bound, changes = -bound, dict(changes)
        share, rest = shares.copy(), 1 - shares
        for i, (_, chance) in changes.items():
            share[i] = chance
        first = at + 1 if taken else at
        places = first + np.flatnonzero(random.random(len(shares) - first) > shares[first:])
        if taken:
            places = np.concatenate(([at], places))
        if len(places):
            only_likeliest = taken == {-1}
            ways, chances, left = yield words[places], random.random(len(places)), None if only_likeliest else taken
            share[places], rest[places] = chances, 1 - chances
            if taken:
                rest[at] = left[0]
            changes.update(zip(places.tolist(), zip(ways.tolist(), chances.tolist())))
        logs = np.log(share)
        upto = np.concatenate(([0.0], np.cumsum(logs)))
        found.append((bound, float(upto[-1]), {i: way for i, (way, _) in changes.items()}))
        with np.errstate(divide="ignore"):
            mass = upto[at:-1] + np.log(np.where(rest[at:] > 1e-12, rest[at:], 0.0))
        bounds = -np.logaddexp(-bound, np.log(random.exponential(size=len(mass))) - mass)
        for i in np.argsort(-bounds)[: count - len(found) + 1].tolist():
            if np.isfinite(bounds[i]):
                word = at + i
                own = changes[word][0] if word in changes else -1  # -1 stands for the likeliest pieces
                before = {j: c for j, c in changes.items() if j < word}
                heapq.heappush(queue, (-float(bounds[i]), made, word, before, (taken if word == at else frozenset()) | {own}))
                made += 1
    limit = -queue[0][0] if queue else -np.inf
    return [{"changes": changes, "log_chance": chance, "score": score,
             "inclusion": float(-np.expm1(-np.exp(min(chance - limit, 50.0))))} for score, chance, changes in found]


def sample_together(batch: Batch, count: int, seeds: list[int]) -> list[list[dict]]:
    """Samples of every text; all searches that wait for draws get them at once."""
    found: list[list[dict]] = [[] for _ in seeds]
    waiting = [(i, sample(words, batch.shares[words], count, np.random.default_rng(seed)), None)
               for i, (words, seed) in enumerate(zip(batch.texts, seeds)) if len(words)]
    while waiting:
        words, marks, taken, spans, upto = [], [], {}, [], 0
        for i, search, drawn in waiting:
            try:
                word, mark, used = search.send(drawn)
            except StopIteration as done:
                found[i] = done.value
                continue
            if used:
                taken[upto] = used
            words.append(word)
            marks.append(mark)
            spans.append((i, search, slice(upto, upto + len(word))))
            upto += len(word)
        drawn = batch.draw(np.concatenate(words), np.concatenate(marks), taken) if words else ()
        waiting = [(i, search, tuple(part[span] for part in drawn)) for i, search, span in spans]
    return found


def encode_together(texts: list[str | None], seeds: list[int], samples: int, vocabulary: Vocabulary) -> list[pa.Array]:
    """Arrays of ids, samples and whether all of them decode to their text."""
    batch = Batch((words_of(text) if text else [] for text in texts), vocabulary)
    drawn = sample_together(batch, samples, seeds)
    cut = []
    for words, found in zip(batch.texts, drawn):
        for one in found:
            ways = words + len(batch.words)
            ways[list(one["changes"])] = list(one["changes"].values())
            cut.append(ways)
    ids, sampled = batch.joined(batch.texts), batch.joined(cut)
    upto = np.cumsum([0, *map(len, drawn)])
    flat = list(chain.from_iterable(drawn))
    columns = [pa.array([one[name] for one in flat], pa.float64()) for name in ("log_chance", "score", "inclusion")]
    rows = pa.StructArray.from_arrays([sampled, *columns], ["ids", "log_chance", "score", "inclusion"])
    again = vocabulary.gives_back(sampled, chain.from_iterable([text] * len(found) for text, found in zip(texts, drawn)))
    decoded = [own and all(again[a:b]) for own, a, b in zip(vocabulary.gives_back(ids, (text or "" for text in texts)), upto, upto[1:])]
    return [ids, pa.ListArray.from_arrays(pa.array(upto, pa.int32()), rows), pa.array(decoded, pa.bool_())]


def _lists(array: pa.ListArray) -> Iterator[np.ndarray]:
    values, offsets = array.values.to_numpy(), array.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets, offsets[1:]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(
    documents: DataFrame, key: str = "doc_id", model_path: str | None = None, samples: int = 2, power: float = 2.0, seed: int = 1,
    together: int = 500_000,
) -> DataFrame:
    """``key``, ``ids``, ``samples`` and ``decoded`` for every text of ``documents``.

    ``ids`` is the model's own encoding. ``samples`` are different segmentations
    with the logarithm of their chance, their perturbed score and their
    probability of being among the samples; a text with fewer segmentations gets
    all of them. Draws depend on ``seed``, the key and the text alone. ``decoded``
    tells whether every encoding gives the text back; only the model's space mark
    in a text prevents it. Null and empty texts have no pieces and no samples.

    Texts of up to ``together`` characters share their words' lattices. More of them
    take a tenth less time and some 250 MB more memory in each worker; results are the same.
    """
    spark = documents.sparkSession
    ship_library(spark)
    with open(model_path or default_model(), "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    worker_key = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept_by_worker(worker_key, lambda: Vocabulary(content.value, power))
        for batch in batches:
            texts, marks = batch.column("text").to_pylist(), batch.column("mark").to_pylist()
            upto = np.cumsum([len(text or "") for text in texts]) // together
            starts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(texts)]
            for a, b in zip(starts, starts[1:]):
                seeds = [mark & 0xFFFFFFFFFFFFFFFF for mark in marks[a:b]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(a, b - a), *encode_together(texts[a:b], seeds, samples, vocabulary)],
                    [key, "ids", "samples", "decoded"])

    rows = documents.select(F.col(key).alias("key"), "text", F.xxhash64(F.lit(seed), F.col(key), "text").alias("mark"))
    return rows.mapInArrow(encode, f"`{key}` {dict(documents.dtypes)[key]}, ids array<int>, samples array<struct<"
                                   "ids:array<int>,log_chance:double,score:double,inclusion:double>>, decoded boolean")


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` restored from the column ``ids``; null stays null."""
    with open(model_path or default_model(), "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sentencepiece.SentencePieceProcessor(model_proto=content.value)
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else model.decode([int(i) for i in ids]))

    return encoded.withColumn("text", F.pandas_udf(decode, "string")("ids"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document, and two sampled segmentations."""
    return encode_texts(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), together=4_000_000)
