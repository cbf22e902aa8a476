"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

The root of a word's tree is its leftmost pair of lowest rank.  A merge changes three
leaves, so a word of n symbols takes O(n log n) steps however long it is.  The trees of all
short words that a batch brings anew are worked side by side, one in each row of a matrix.

:class:`MergedPieces` keeps what was merged: most pieces of text come back again and again,
and then cost one look-up.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

NO_PAIR = 1 << 62
#: Words of up to so many symbols are merged side by side.
SHORT, NO_SHORT_PAIR = 64, (1 << 31) - 1
#: Symbols, with the room of shorter words, that are merged side by side at once.
SYMBOLS_AT_ONCE = 1 << 18
MERGED_BITS = 31
#: Pieces and symbols that a Python worker remembers.  Bounds its memory, not the result.
REMEMBERED_PIECES, REMEMBERED_IDS = 400_000, 4_000_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``lengths[0]`` numbers, then those of the next start."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class MergeTable:
    """Which adjacent symbols merge, in what order (lowest rank first), and into what."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        pairs = left.astype(np.int64) << 32 | right
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], np.int64(NO_PAIR))
        self.ranks = np.append(rank[order], 0).astype(np.int32)
        self.merged = np.append(merged[order], 0).astype(np.int32)
        self.of_pair = dict(zip(pairs.tolist(), (rank.astype(np.int64) << MERGED_BITS | merged).tolist()))

    def merge_long(self, ids: list[int]) -> list[int]:
        """The symbols left of one word."""
        pairs = len(ids) - 1
        if pairs < 1:
            return ids
        of_pair = self.of_pair
        shift = pairs.bit_length()
        place = (1 << shift) - 1

        def leaf_value(left: int, right: int, at: int) -> int:
            told = of_pair.get(left << 32 | right)
            return NO_PAIR if told is None else told >> MERGED_BITS << shift | at

        # Leaf ``pairs + i`` belongs to the pair that starts at symbol i: its rank, then i.
        tree = [NO_PAIR] * pairs + [leaf_value(a, b, i) for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        for node in range(pairs - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, pairs + 2)), list(range(-1, pairs))
        while (best := tree[1]) != NO_PAIR:
            left = best & place
            right = after[left]
            ids[left] = of_pair[ids[left] << 32 | ids[right]] & (1 << MERGED_BITS) - 1
            ids[right] = -1
            following = after[left] = after[right]
            changed = [(right, NO_PAIR)] if right < pairs else []
            if following <= pairs:
                before[following] = left
                changed.append((left, leaf_value(ids[left], ids[following], left)))
            else:
                changed.append((left, NO_PAIR))
            if (previous := before[left]) >= 0:
                changed.append((previous, leaf_value(ids[previous], ids[left], previous)))
            for leaf, value in changed:
                node = pairs + leaf
                tree[node] = value
                while node > 1:
                    value = min(value, tree[node ^ 1])
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [i for i in ids if i >= 0]

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaf values of pairs of symbols: rank, then place; a symbol of -1 pairs with none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs.take(at) == pair) & (right >= 0), self.ranks.take(at) * SHORT + place,
                        NO_SHORT_PAIR).astype(np.int32)

    def _merge_short(self, symbols: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of words of at most ``width``, joined, and the number left of each word."""
        n = len(lengths)
        ids = np.full((n, width + 1), -1, np.int32)
        ids[:, :width][np.arange(width) < lengths[:, None]] = symbols
        tree = np.full((n, 2 * width), NO_SHORT_PAIR, np.int32)
        tree[:, width:] = self._leaves(ids[:, :-1], ids[:, 1:], np.arange(width))
        half = width // 2
        while half:
            tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])
            half //= 2
        # Flat views: row r's symbol i is at r * (width + 1) + i, its node k at r * 2 * width + k.
        flat, nodes = ids.reshape(-1), tree.reshape(-1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), n)
        before = np.tile(np.arange(-1, width), n)
        row = np.arange(n)
        while len(row := row[nodes.take(row * 2 * width + 1) < NO_SHORT_PAIR]):
            own, top = row * (width + 1), row * 2 * width
            left = nodes.take(top + 1) % SHORT
            right = after.take(own + left)
            following = after.take(own + right)
            previous = before.take(own + left)
            pair = flat.take(own + left).astype(np.int64) << 32 | flat.take(own + right)
            merged = self.merged.take(np.searchsorted(self.pairs, pair))
            flat[own + left] = merged
            flat[own + right] = -1
            after[own + left] = following
            before[own + following] = left
            nodes[top + width + right] = NO_SHORT_PAIR
            nodes[top + width + left] = self._leaves(merged, flat.take(own + following), left)
            linked = np.flatnonzero(previous >= 0)
            previous = previous[linked]
            nodes[top[linked] + width + previous] = self._leaves(
                flat.take(own[linked] + previous), merged[linked], previous)
            for first, leaf in ((top, right), (top, left), (top[linked], previous)):
                node = (width + leaf) >> 1
                while node.size and node[0]:
                    below = first + 2 * node
                    nodes[first + node] = np.minimum(nodes.take(below), nodes.take(below + 1))
                    node >>= 1
        kept = ids >= 0
        return ids[kept], kept.sum(axis=1)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of many words, joined in their order, and the number left of each."""
        starts = np.cumsum(lengths) - lengths
        width = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        parts, left = [], np.zeros(len(lengths), np.int64)
        for own_width in np.unique(width[width <= SHORT]).tolist():
            every, most = np.flatnonzero(width == own_width), SYMBOLS_AT_ONCE // own_width
            for words in np.split(every, range(most, len(every), most)):
                ids, left[words] = self._merge_short(
                    symbols[ranges(starts[words], lengths[words])], lengths[words], own_width)
                parts.append((words, ids))
        for word in np.flatnonzero(width > SHORT):
            ids = np.array(self.merge_long(symbols[starts[word]:starts[word] + lengths[word]].tolist()), np.int32)
            left[word] = len(ids)
            parts.append((np.array([word]), ids))
        joined, begin = np.empty(left.sum(), np.int32), np.cumsum(left) - left
        for words, ids in parts:
            joined[ranges(begin[words], left[words])] = ids
        return joined, left


class MergedPieces:
    """Token ids of pieces of text, each worked out when it first comes.

    ``encode`` gives the ids of new pieces, joined, and the number of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 pieces: int = REMEMBERED_PIECES, ids: int = REMEMBERED_IDS):
        self.encode, self.most_pieces, self.most_ids = encode, pieces, ids
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 12, np.int64)
        self.lengths = np.zeros(1 << 12, np.int64)
        self.used = np.zeros(1 << 12, np.int64)
        self.filled = self.batch = 0

    def _forget(self) -> None:
        """Keep the pieces used of late, up to half of the room."""
        n = len(self.slots)
        recent = np.argsort(-self.used[:n], kind="stable")
        sizes = np.cumsum(self.lengths[recent])
        recent = np.sort(recent[(np.arange(n) < self.most_pieces // 2) & (sizes <= self.most_ids // 2)])
        names = np.fromiter(self.slots, object, n)[recent]
        self.slots = dict(zip(names.tolist(), range(len(names))))
        kept = self.ids[ranges(self.starts[recent], self.lengths[recent])]
        for column in (self.lengths, self.used):
            column[:len(recent)] = column[recent]
        self.starts[:len(recent)] = np.cumsum(self.lengths[:len(recent)]) - self.lengths[:len(recent)]
        self.ids, self.filled = np.concatenate([kept, np.zeros(1 << 16, np.int32)]), len(kept)

    def _add(self, pieces: list[str]) -> None:
        ids, lengths = self.encode(pieces)
        first, last = len(self.slots), len(self.slots) + len(pieces)
        if last > len(self.starts):
            more = np.zeros(max(last, 2 * len(self.starts)) - len(self.starts), np.int64)
            self.starts, self.lengths, self.used = (
                np.concatenate([c, more]) for c in (self.starts, self.lengths, self.used))
        if self.filled + len(ids) > len(self.ids):
            more = np.zeros(max(self.filled + len(ids), 2 * len(self.ids)) - len(self.ids), np.int32)
            self.ids = np.concatenate([self.ids, more])
        self.slots.update(zip(pieces, range(first, last)))
        self.lengths[first:last] = lengths
        self.starts[first:last] = self.filled + np.cumsum(lengths) - lengths
        self.ids[self.filled:self.filled + len(ids)] = ids
        self.filled += len(ids)

    def find(self, pieces: list[str]) -> np.ndarray:
        """The slot of each piece, good until the next call."""
        if len(self.slots) > self.most_pieces or self.filled > self.most_ids:
            self._forget()
        slots = np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            self._add(list(dict.fromkeys(map(pieces.__getitem__, missing.tolist()))))
            slots[missing] = np.fromiter(map(self.slots.__getitem__, map(pieces.__getitem__, missing.tolist())),
                                         np.int64, len(missing))
        self.batch += 1
        self.used[slots] = self.batch
        return slots

    def ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, joined, and the number of each."""
        slots = self.find(pieces)
        lengths = self.lengths[slots]
        return self.ids[ranges(self.starts[slots], lengths)], lengths

    def counts_of(self, pieces: list[str]) -> np.ndarray:
        """The number of token ids of each piece."""
        slots = self.find(pieces)
        return self.lengths[slots]
