"""Context mixing over running text: every word is written as the bits of a code, and several
predictors say what the next bit will be.

A word's code follows from its count, so frequent words take few bits; all rare words share one
escape code and are spelled by other means. The predictors of a bit are the words' counts, the
counts in the text's kind, the counts behind the same previous word, and what followed the last
time that the text held the same one or two words. A mixer weighs them; a gate picks its weights by
how well the text has repeated itself so far. A last stage corrects the mixed probability by what
such predictions came to. Word order thus changes a text's score.

The counts behind previous words are states in one hashed table. A state keeps a check of its
context, so that another context that falls on its slot is told nothing instead of something wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from lotwatch.llm.textbytes import mix

ROWS = 1024  # of the table of contexts; each is filled on its own, from the contexts that hash to it
MOST_SLOTS = 1 << 14  # in a row
RANK_BITS = 22  # a context is the other 42 bits of a hash
GATES = 7
STEPS = 33
FINE = 16  # parts of a step in which probabilities are worked out once
SLICE = 1 << 14  # words worked on at once
TRUST = 4.0  # how many sightings a context needs to weigh as much as the counts of all text
SCALE = 8  # table entries are log odds in eighths


@dataclass
class Codes:
    """Symbol s is written by the steps ``first[s]:first[s + 1]``, each a node and the bit taken there."""
    first: np.ndarray
    node: np.ndarray
    bit: np.ndarray
    order: np.ndarray  # the symbols by code, so that those with the same beginning stand together

    def node_counts(self, n: np.ndarray) -> np.ndarray:
        """How often a 0 and a 1 are taken at each node by symbols that occur ``n`` times."""
        nodes = int(self.node.max()) + 1
        return np.bincount(self.node * 2 + self.bit, np.repeat(n, np.diff(self.first)), nodes * 2).reshape(-1, 2)


def make_codes(n: np.ndarray) -> Codes:
    """Prefix-free codes whose lengths are the symbols' information, rounded up."""
    length = np.maximum(np.ceil(-np.log2(n / n.sum())), 1).astype(np.int64)
    order = np.argsort(length, kind="stable")
    size = np.int64(1) << (50 - length[order])
    code = np.empty(len(n), np.int64)
    code[order] = (np.cumsum(size) - size) >> (50 - length[order])
    first = np.concatenate([[0], np.cumsum(length)])
    left = np.repeat(first[1:], length) - np.arange(first[-1])
    code = np.repeat(code, length)
    depth = np.repeat(length, length) - left
    before = (np.int64(1) << depth) | (code >> left)
    # Nodes within four bits of each other get neighbouring numbers, so that what is known of them lies together.
    near, low = before >> (depth & 3), np.int64(1) << (depth & 3)
    node = np.unique((near << 4) | low | (before & (low - 1)), return_inverse=True)[1]
    return Codes(first, node.astype(np.int32),
                 ((code >> (left - 1)) & 1).astype(np.int8), order)


def plain_odds(counts: np.ndarray) -> np.ndarray:
    return np.log((counts[:, 1] + 0.05) / (counts[:, 0] + 0.05)).astype(np.float32)


def context_odds(counts: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """What a context adds to the log odds of all text; nothing at nodes that it never saw."""
    p = 1 / (1 + np.exp(-plain.astype(np.float64)))
    own = np.log((counts[:, 1] + TRUST * p) / (counts[:, 0] + TRUST * (1 - p)))
    return np.clip(np.round((own - plain) * SCALE), -127, 127).astype(np.int8)


def contexts(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of what each word stands behind, a row each: the word before it, and the two before it.
    Nothing stands before a text's first word."""
    one = np.zeros(len(words), np.uint64)
    one[1:] = words[:-1]
    one[starts] = 0
    two = np.zeros(len(words), np.uint64)
    two[1:] = one[:-1]
    two[starts] = 0
    return np.stack([mix(one + np.uint64(1)), mix(mix(one + np.uint64(2)) + two)])


def row_slots(n_words: int) -> int:
    """How many slots a row has for so many words of training: more the more words, within bounds."""
    return int(np.clip(4 * n_words // ROWS, 64, MOST_SLOTS)) // 16 * 16


def _slots(context: np.ndarray, node: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot in its row and the check of each state, from 32 bits of its context. Sixteen nodes in
    a row share their slots' neighbourhood."""
    node = node.astype(np.uint32)
    state = node >> np.uint32(4)
    state *= np.uint32(0x9E3779B1)
    state += context
    slot = ((state >> np.uint32(15)) * np.uint32(slots // 16)) >> np.uint32(17)
    slot <<= np.uint32(4)
    slot |= (node ^ state) & np.uint32(15)
    return slot, state.astype(np.uint8)


def fill_row(codes: Codes, plain: np.ndarray, pairs: np.ndarray, n: np.ndarray, slots: int) -> np.ndarray:
    """A row of the table of contexts: in each slot a state's check and what it adds to the log odds.
    ``pairs`` are a context and the rank of a symbol seen behind it, ``n`` how often. Of states that
    share a slot, the most frequent one has it."""
    order = np.argsort(pairs, kind="stable")
    pairs, n = pairs[order], n[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    pairs, n = pairs[first], np.add.reduceat(n.astype(np.int64), first)
    context = (pairs >> np.uint64(RANK_BITS)).astype(np.uint32)
    symbol = codes.order[(pairs & np.uint64((1 << RANK_BITS) - 1)).astype(np.int64)]
    step, end = codes.first[symbol], codes.first[symbol + 1]
    best = np.zeros(slots, np.uint64)
    while len(step):  # one bit of all codes at a time; symbols that agree so far are neighbours
        node, bit = codes.node[step], codes.bit[step]
        first = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (context[1:] != context[:-1])))
        seen, ones = np.add.reduceat(n, first), np.add.reduceat(n * bit, first)
        node = node[first]
        adds = context_odds(np.stack([seen - ones, ones], 1), plain[node])
        slot, check = _slots(context[first], node, slots)
        np.maximum.at(best, slot, (seen.astype(np.uint64) << np.uint64(16)) | (check.astype(np.uint64) << np.uint64(8))
                      | adds.view(np.uint8))
        step = step + 1
        more = step < end
        step, end, context, n = step[more], end[more], context[more], n[more]
    return best.astype(np.uint16)


def _last_time(keys: np.ndarray) -> np.ndarray:
    """Where each key stood last before its place, or -1. Keys and places are sorted as one number,
    so a key's lowest bits do not count."""
    low = np.uint64(max(len(keys).bit_length(), 22))
    both = np.sort((keys >> low << low) | np.arange(len(keys), dtype=np.uint64))
    place = (both & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    same = (both[1:] >> low) == (both[:-1] >> low)
    last = np.full(len(keys), -1)
    last[place[1:][same]] = place[:-1][same]
    return last


def repeats(words: np.ndarray, text: np.ndarray, starts: np.ndarray,
            behind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each word the place of the word that its text had behind the same two words (or else the
    same one) before, and the gate: 0 without such a place, higher the better this foretold lately.
    ``behind`` is :func:`contexts`, when the caller holds it already."""
    own = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    after_one, after_two = (_last_time(mix(context + own)) for context in (
        contexts(words, starts) if behind is None else behind))
    place = np.where(after_two >= 0, after_two, after_one)
    right = np.zeros((2, len(words)), bool)
    right[0, 1:] = ((place >= 0) & (words[place] == words))[:-1]
    right[0, starts] = False
    right[1, 1:] = right[0, :-1]
    gate = 1 + 3 * (after_two >= 0) + right[0] + (right[0] & right[1])
    return place, np.where(place >= 0, gate, 0)


def first_weights() -> np.ndarray:
    """Where learning starts: counts, kind and previous word add up; repeats count by their gate."""
    return np.array([[1.0, 0.5, 0.7, strength] for strength in (0, 0.5, 2, 3, 1, 3, 5)])


def first_curve() -> np.ndarray:
    return np.tile(1 / (1 + np.exp(-(np.arange(STEPS) - (STEPS - 1) / 2))), (GATES, 1))


@dataclass
class WordModel:
    codes: Codes
    plain: np.ndarray  # log odds of each node in all text
    kinds: np.ndarray  # what each kind of text adds, a row each; row 0 is no kind
    rows: np.ndarray  # what each previous word adds: the table of contexts
    weights: np.ndarray = field(default_factory=first_weights)
    curve: np.ndarray = field(default_factory=first_curve)
    again: np.ndarray = field(default_factory=lambda: np.full(GATES, 0.1))  # rare words met again

    @cached_property
    def written(self) -> np.ndarray:
        """The log10 probability of a 0 and then of a 1 for each gate and mixed prediction: that of the
        mixer, averaged with what such predictions came to."""
        total = (np.arange(STEPS * FINE) + 0.5) / FINE - STEPS / 2
        p = np.clip((1 / (1 + np.exp(-total)) + np.repeat(self.curve, FINE, 1)) / 2, 1e-7, 1 - 1e-7)
        return np.log10(np.stack([1 - p, p])).ravel()


def predict(model: WordModel, symbol: np.ndarray, foretold: np.ndarray, gate: np.ndarray, kind: np.ndarray,
            context: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the words: where each word's steps begin, and for each step its bit, its gate and
    the predictors' log odds."""
    codes, nodes, slots = model.codes, len(model.plain), model.rows.shape[1]
    last, context = len(codes.node) - 1, context.astype(np.uint64)
    row, context = (context >> np.uint64(54)).astype(np.int64) * slots, (context >> np.uint64(RANK_BITS)).astype(np.uint32)
    for at in range(0, len(symbol), SLICE):
        part = slice(at, at + SLICE)
        start = codes.first[symbol[part]]
        length = codes.first[symbol[part] + 1] - start
        begun = np.cumsum(length) - length
        place = np.arange(begun[-1] + length[-1])
        step = np.repeat(start - begun, length) + place
        node, bit = codes.node[step].astype(np.int64), codes.bit[step]
        # A node belongs to one beginning of a code, so equal nodes mean that all bits so far agree.
        other = np.minimum(np.repeat(codes.first[foretold[part]] - begun, length) + place, last)
        own_gate = np.repeat(gate[part], length) * (codes.node[other] == node)
        odds = np.empty((4, len(place)), np.float32)
        odds[0] = model.plain[node]
        odds[1] = model.kinds.ravel()[np.repeat(kind[part] * nodes, length) + node]
        slot, check = _slots(np.repeat(context[part], length), node, slots)
        state = model.rows.ravel()[np.repeat(row[part], length) + slot]
        np.multiply(state.astype(np.int8), (state >> 8) == check, out=odds[2])
        odds[1:3] *= np.float32(1 / SCALE)
        odds[3] = (2 * codes.bit[other] - 1) * (own_gate > 0)
        yield part, begun, bit, own_gate, odds


def mixed(odds: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weights = weights.T.astype(np.float32, order="C")
    return np.clip(sum(own_weights[gate] * own for own_weights, own in zip(weights, odds)), -15.9, 15.9)


def _places(total: np.ndarray, gate: np.ndarray, fine: int = 1) -> np.ndarray:
    return gate * (STEPS * fine) + ((total + np.float32(STEPS / 2)) * np.float32(fine)).astype(np.int32)


def score_words(model: WordModel, *words: np.ndarray) -> np.ndarray:
    """The log10 probability of each word's code. The arguments are those of ``predict``."""
    out = np.zeros(len(words[0]))
    for part, begun, bit, gate, odds in predict(model, *words):
        place = _places(mixed(odds, gate, model.weights), gate, FINE)
        out[part] = np.add.reduceat(model.written[place + bit * np.int32(GATES * STEPS * FINE)], begun)
    return out


class Mixer:
    """Learns the weights online: after each slice they move against the error, by less the more
    was seen. It also counts what followed each prediction, for the last stage."""

    def __init__(self, model: WordModel):
        self.model, self.weights = model, first_weights()
        self.curvature = np.full(self.weights.shape, 50.0)
        self.hits, self.again = np.zeros((GATES, STEPS, 2)), np.zeros((GATES, 2))

    def learn(self, *words: np.ndarray) -> None:
        for _, _, bit, gate, odds in predict(self.model, *words):
            total = mixed(odds, gate, self.weights)
            self.hits += np.bincount(_places(total, gate) * 2 + bit,
                                     minlength=self.hits.size).reshape(self.hits.shape)
            p = 1 / (1 + np.exp(-total))
            for k, own in enumerate(odds):
                self.curvature[:, k] += np.bincount(gate, p * (1 - p) * own * own, GATES)
            for k, own in enumerate(odds):
                self.weights[:, k] += np.bincount(gate, (bit - p) * own, GATES) / self.curvature[:, k] / 2


def finish(model: WordModel, learned: list[tuple[float, np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Put together what several mixers learned, each with the number of words that it saw."""
    if not learned:
        return
    n, weights, hits, again = zip(*learned)
    model.weights = np.average(weights, 0, n)
    hits, again = np.sum(hits, 0), np.sum(again, 0)
    model.curve = (hits[:, :, 1] + 10 * first_curve()) / (hits.sum(2) + 10)
    model.again = (again[:, 1] + 0.2) / (again.sum(1) + 2)
