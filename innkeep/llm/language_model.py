"""Scores texts with an n-gram model held as a weighted automaton with backoff.

Every context that the model knows successors of is a state.  Its arcs lead over known n-grams, and
a failure arc leads to the next shorter context at a cost.  A walk over a text adds up log-probabilities.

The model of a large corpus fits no single task.  So the documents are dealt into blocks, each block
asks once for every n-gram that it holds, and compiles the automaton that its own texts can reach.
Questions don't name an n-gram's context, which would double them: a block knows the contexts of what
it holds, so for each known n-gram one of the blocks that hold it counts it as a successor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm import packed
from innkeep.llm.blocks import BLOCK, blocks_for, in_blocks
from innkeep.llm.sketch import Frequent, frequent
from innkeep.llm.tables import batch
from innkeep.llm.words import Words, column, slices, windows, words_in, words_of

#: The token after a text's last word.
END = np.uint64(0x8F1BBCDC5A827999)
DISCOUNT = 0.75
_BYTES_A_WORD = 6
#: Tokens worked on at once: arrays this small are used again, while larger ones cost more to get than to fill.
_SLICE = 1 << 16
#: Stands where no n-gram begins, and sorts after all fingerprints.
_NONE = np.uint64(1 << packed.BITS)

_SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                     ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                     ("score", pa.float64())])


@dataclass(frozen=True)
class Grams:
    """The distinct n-grams of some texts, words among them, by sorted fingerprint.

    `at` has a row for each size: the n-gram that begins at each token, or -1.
    """

    gram: np.ndarray
    at: np.ndarray

    def contexts(self) -> np.ndarray:
        """Each n-gram without its last word, or -1 for a word."""
        out = np.full(len(self.gram), -1)
        for shorter, longer in pairwise(self.at):
            held = longer >= 0
            out[longer[held]] = shorter[held]
        return out


def with_end(words: Words) -> Words:
    """The words of each text, then one end."""
    return Words(np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)))


@dataclass(frozen=True)
class Automaton:
    """States are numbered from 0, the empty context; each known n-gram is an arc from the state of its context."""

    known: np.ndarray
    arc_score: np.ndarray
    arc_to: np.ndarray
    length: np.ndarray  # words in each state's context
    fail_score: np.ndarray
    fail_to: np.ndarray

    def score(self, grams: Grams, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each token; text i holds tokens first[i]:first[i + 1], one at least.

        All tokens are walked over at once, since the longest arc that ends at a token tells the state after it.
        """
        arc = grams.at[0, :-1].copy()
        for size, longer in enumerate(grams.at[1:], 2):
            start = np.flatnonzero((longer >= 0) & self.known[longer])
            arc[start + size - 1] = longer[start]
        state = np.r_[0, self.arc_to[arc[:-1]]]
        state[first[:-1]] = 0
        total = np.zeros(len(arc))
        for begin in range(0, len(total), _SLICE):
            left = np.arange(begin, min(begin + _SLICE, len(total)))
            while len(left):
                length = self.length[state[left]]
                arc = grams.at[length, left - length]
                taken = (length == 0) | (arc >= 0) & self.known[arc]
                total[left[taken]] += self.arc_score[arc[taken]]
                left = left[~taken]
                total[left] += self.fail_score[state[left]]
                state[left] = self.fail_to[state[left]]
        return total


def _sorted_places(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints in their order, and the place of each before.

    Sorting numbers is several times faster than sorting places, so each place replaces the last bits of its
    fingerprint first; the few that this leaves out of order are sorted again.
    """
    bits = len(fingerprints).bit_length()
    low = np.uint64((1 << bits) - 1)
    places = fingerprints << np.uint64(63 - packed.BITS)
    places &= ~low
    places |= np.arange(len(places), dtype=np.uint64)
    places.sort()
    places &= low
    places = places.view(np.int64)
    found = fingerprints[places]
    if (found[1:] < found[:-1]).any():
        again = np.argsort(found, kind="stable")
        found, places = found[again], places[again]
    return found, places


def _begun(words: Words, order: int, sketch: Frequent | None) -> np.ndarray:
    """A row for each size: the fingerprint of the n-gram that begins at each token, or _NONE; one more column ends it.

    Of the longer ones only those count that the sketch, if any, may contain.  They are many, so they keep
    8 bits less of their fingerprints than words do.  Their size takes the place, so that n-grams of
    different sizes never share a fingerprint; of one size, a few in a million may.
    """
    out = np.full((order, len(words.hashes) + 1), _NONE)
    text = 0
    while text < len(words.first) - 1:
        begin = words.first[text]
        stop = max(text + 1, int(np.searchsorted(words.first, begin + _SLICE, side="right")) - 1)
        part = Words(words.hashes[begin:words.first[stop]], words.first[text:stop + 1] - begin)
        for size in range(1, order + 1):
            runs = windows(part, size)
            hashes, start = runs.hashes, words.first[text:][runs.text] + runs.at
            if size > 1 and sketch is not None:
                maybe = sketch.may_contain(hashes)
                hashes, start = hashes[maybe], start[maybe]
            hashes = hashes >> np.uint64(64 - packed.BITS)
            out[size - 1, start] = hashes | np.uint64(1) if size == 1 else hashes & ~np.uint64(0xFF) | np.uint64(2 * (size - 2))
        text = stop
    return out


def _firsts(fingerprints: np.ndarray) -> np.ndarray:
    """Which of some sorted fingerprints differ from the one before."""
    return np.r_[True, fingerprints[1:] != fingerprints[:-1]][:len(fingerprints)]


def grams_of(words: Words, order: int, sketch: Frequent | None = None) -> Grams:
    """All n-grams of up to `order` words; of the longer ones only those that the sketch, if any, may contain."""
    found, places = _sorted_places(_begun(words, order, sketch).ravel())
    known = np.searchsorted(found, _NONE)
    found, places = found[:known], places[:known]
    new = _firsts(found)
    at = np.full(order * (len(words.hashes) + 1), -1)
    at[places] = np.cumsum(new) - 1
    return Grams(found[new], at.reshape(order, -1))


def counted_grams(words: Words, learned: np.ndarray, order: int, sketch: Frequent | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints that `grams_of` finds and their counts, in a third of its time: no places are kept."""
    marked = _begun(words, order, sketch)
    marked <<= np.uint64(1)
    marked[:, :-1] |= learned
    marked = marked.ravel()
    marked.sort()
    marked = marked[:np.searchsorted(marked, _NONE << np.uint64(1))]
    first = np.flatnonzero(_firsts(marked >> np.uint64(1)))
    gram = marked[first] >> np.uint64(1)
    marked &= np.uint64(1)
    return gram, np.add.reduceat(marked, first).astype(np.int64) if len(first) else np.zeros(0, dtype=np.int64)


def compile_automaton(grams: Grams, alone: np.ndarray, count: np.ndarray, mass: np.ndarray, known: np.ndarray) -> Automaton:
    """The automaton of those n-grams that are `known`.

    `alone` holds the probability of a word by itself, `count` the n-grams' counts, and `mass` the
    discounted counts of their known successors.
    The model knows every n-gram of some count, so what begins or ends a known n-gram is known as well.
    An n-gram that shares its fingerprint may seem to occur more often than its context, which bounds it.
    """
    is_state = mass > 0
    state = np.where(is_state, np.cumsum(is_state), 0)
    leave = 1 - mass / np.maximum(count, 1)  # the share that a context leaves to the shorter one
    chance = alone.copy()  # of an n-gram's last word after the others
    after = state.copy()  # the state that an n-gram leads to: its longest ending that is one
    length = np.ones(is_state.sum() + 1, dtype=np.int64)
    fail_to = np.zeros(len(length), dtype=np.int64)
    for size, (shorter, longer) in enumerate(pairwise(grams.at), 2):
        for begin in range(0, len(longer), _SLICE):
            part = longer[begin:begin + _SLICE]
            start = begin + np.flatnonzero((part >= 0) & known[part])
            gram, context, rest = longer[start], shorter[start], shorter[start + 1]
            most = np.maximum(count[context], 1)
            chance[gram] = (np.minimum(count[gram], most) - DISCOUNT) / most + leave[context] * chance[rest]
            after[gram] = after[rest]
            if size < len(grams.at):  # the longest n-grams are no states
                found = gram[is_state[gram]]
                fail_to[state[found]] = after[found]
                length[state[found]] = size
        after[is_state] = state[is_state]
    fail_to[0] = length[0] = 0
    return Automaton(known, np.log10(chance), after, length, np.r_[0, np.log10(leave[is_state])], fail_to)


def vocabulary(gram: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How many tokens and how many distinct tokens some n-grams of these counts hold, ends included."""
    words = n[gram & np.uint64(1) > 0]
    return np.array([words.sum(), np.count_nonzero(words)], dtype=np.int64)


def score_texts(documents: DataFrame, held_out: Column, order: int = 3, at_least: int = 1) -> DataFrame:
    """Score every text with a model learned from the documents that aren't `held_out`.

    The model holds all words and every longer n-gram, up to `order`, that training texts hold
    `at_least` times; counts cover all training texts.  Absolute discounting leaves each context's
    remaining probability to the next shorter one; words alone get half a count more, and so does
    the unknown word.  A null text scores as an empty one: just its end.  A document whose
    `held_out` is null is learned from.  Returns one row per document: doc_id, held_out, n_tokens,
    n_known (tokens that training texts hold), train_tokens, base_score (words alone) and score,
    both as log10 probabilities.
    """
    documents = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks, megabytes = in_blocks(documents)
    buckets = blocks_for(megabytes)
    training = documents.where("NOT held_out").select("text")

    def longer_grams(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(rows):
            words = with_end(words_of(part["text"]))
            yield from (windows(words, size).hashes for size in range(2, order + 1))

    # A sketch spares questions about rare n-grams; a model that holds all of them needs none.
    sketch = frequent(training, longer_grams, (order - 1) * megabytes * 1e6 / _BYTES_A_WORD, at_least) if at_least > 1 else None
    shared = documents.sparkSession.sparkContext.broadcast(sketch)

    def read(rows: pa.Table) -> tuple[Words, np.ndarray]:
        """The words of a block, and which of them the model learns from."""
        words = with_end(words_in(rows))
        return words, np.repeat(~column(rows, "held_out").to_numpy(zero_copy_only=False), words.counts)

    def to_buckets(rows: pa.Table, gram: np.ndarray, *counts: np.ndarray, named: bool = False) -> pa.Table:
        """Counts of a block's n-grams, for each bucket those that belong there; `named`, with their fingerprints."""
        spans = list(pairwise(packed.edges(gram, buckets).tolist()))
        names = zip(*(packed.pack(gram[a:b], key, buckets) for key, (a, b) in enumerate(spans)), strict=True) if named else ()
        return packed.messages(range(buckets), [column(rows, BLOCK)[0].as_py()] * buckets, *names,
                               *([packed.pack_counts(n[a:b]) for a, b in spans] for n in counts))

    def from_buckets(answers: pa.Table, gram: np.ndarray) -> list[np.ndarray]:
        """Counts that all buckets sent for a block's n-grams."""
        return unpacked(answers.sort_by("sender"), np.diff(packed.edges(gram, buckets)))

    def unpacked(rows: pa.Table, sizes: np.ndarray) -> list[np.ndarray]:
        return [np.concatenate([packed.unpack_counts(data.as_py(), n) for data, n in zip(rows[name], sizes, strict=True)])
                for name in rows.column_names[2:]]

    def asked_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What a bucket is asked for: who asks, for how many n-grams, their fingerprints, and each block's counts."""
        rows = rows.sort_by("sender")
        grams = [packed.unpack(steps.as_py(), rest.as_py(), key.as_py(), buckets)
                 for key, steps, rest in zip(rows["key"], rows["v0"], rows["v1"], strict=True)]
        sizes = np.array([len(part) for part in grams])
        return rows["sender"].to_numpy(), sizes, np.concatenate(grams), unpacked(rows.drop_columns(["v0", "v1"]), sizes)[0]

    def to_blocks(rows: pa.Table, senders: np.ndarray, sizes: np.ndarray, *counts: np.ndarray) -> pa.Table:
        spans = list(pairwise(np.r_[0, np.cumsum(sizes)].tolist()))
        return packed.messages(senders, [rows["key"][0].as_py()] * len(spans),
                               *([packed.pack_counts(n[a:b]) for a, b in spans] for n in counts))

    def ask(rows: pa.Table) -> pa.Table:
        """Every bucket is asked, if only for its share of the vocabulary."""
        return to_buckets(rows, *counted_grams(*read(rows), order, shared.value), named=True)

    def share(rows: pa.Table) -> pa.Table:
        """For each n-gram: 0 if the model leaves it out, 2 for the one block that shall count it, 1 for others."""
        senders, sizes, gram, n = asked_of(rows)
        gram, first, which = np.unique(gram, return_index=True, return_inverse=True)
        mark = (np.bincount(which, weights=n) >= max(at_least, 1)).astype(np.int64)[which]
        mark[first] *= 2
        return to_blocks(rows, senders, sizes, mark)

    def successors(rows: pa.Table, marks: pa.Table) -> pa.Table:
        """For each context, its known successors that this block shall count, and how often none follows it."""
        words, learned = read(rows)
        grams = grams_of(words, order, shared.value)
        mark, = from_buckets(marks, grams.gram)
        context = grams.contexts()
        distinct = np.bincount(context[(context >= 0) & (mark == 2)], minlength=len(mark))
        last = np.zeros(len(mark), dtype=np.int64)
        for size, (shorter, longer) in enumerate(pairwise(grams.at[:, :-1]) if at_least > 1 else ()):  # else all are known
            # Counted where they stand: two n-grams may share a fingerprint, but not their contexts.
            alone = learned & (shorter >= 0) & ~((longer >= 0) & (mark > 0)[longer])
            start = np.flatnonzero(alone)
            last += np.bincount(shorter[start[words.hashes[start + size] != END]], minlength=len(mark))
        return to_buckets(rows, grams.gram, distinct, last)

    def answer(rows: pa.Table, parts: pa.Table) -> pa.Table:
        """Each n-gram's count in all blocks, its known successors, and how often none follows it.

        Last comes the bucket's share of the vocabulary, the same for all blocks.
        """
        senders, sizes, gram, n = asked_of(rows)
        gram, which = np.unique(gram, return_inverse=True)
        total, distinct, last = (np.bincount(which, weights=part).astype(np.int64)
                                 for part in (n, *unpacked(parts.sort_by("sender"), sizes)))
        out = to_blocks(rows, senders, sizes, total[which], distinct[which], last[which])
        return out.append_column("v3", pa.array([packed.pack_counts(vocabulary(gram, total))] * len(sizes), pa.binary()))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        words, _ = read(rows)
        grams = grams_of(words, order, shared.value)
        train_tokens, distinct_tokens = sum(packed.unpack_counts(data.as_py(), 2) for data in answers["v3"])
        count, distinct, last = from_buckets(answers.drop_columns(["v3"]), grams.gram)
        mass = np.where(distinct > 0, np.maximum(count - last - DISCOUNT * distinct, 0), 0)
        alone = (count + 0.5) / (train_tokens + 0.5 * (distinct_tokens + 1))
        automaton = compile_automaton(grams, alone, count, mass, count >= max(at_least, 1))
        word, text, size = grams.at[0, :-1], words.text_index, rows.num_rows
        return pa.Table.from_batches([batch(
            _SCORED, column(rows, "doc_id"), column(rows, "held_out"), words.counts,
            np.bincount(text, weights=count[word] > 0, minlength=size), np.full(size, train_tokens),
            np.bincount(text, weights=np.log10(alone)[word], minlength=size),
            np.bincount(text, weights=automaton.score(grams, words.first), minlength=size))])

    by_block = blocks.groupBy(BLOCK)
    asked = by_block.applyInArrow(ask, "key int, sender int, v0 binary, v1 binary, v2 binary").groupBy("key")
    marks = asked.applyInArrow(share, "key int, sender int, v0 binary").groupBy("key")
    parts = by_block.cogroup(marks).applyInArrow(successors, "key int, sender int, v0 binary, v1 binary").groupBy("key")
    answers = asked.cogroup(parts).applyInArrow(
        answer, "key int, sender int, v0 binary, v1 binary, v2 binary, v3 binary").groupBy("key")
    return by_block.cogroup(answers).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
