"""Non-recursive suffix array construction using Lyndon-prefix groups.

Implements Baier's algorithm ("Linear-time suffix sorting", 2016), with the second phase from
Bertram, Ellert and Fischer ("Lyndon words accelerate suffix sorting", 2021). It processes suffix
groups sequentially. To vectorize it, many independent texts, called lanes, run in lockstep: each
step processes the next group of every lane. Each suffix is processed once per phase; the bucket
passes within a step are delegated to NumPy's sort.
"""

from collections.abc import Iterator

import numpy as np

from rowrelay.llm.arrays import concat_ranges, find_runs


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the strings between `offsets`, as indices into `data`."""
    lengths = np.diff(offsets) + 1
    # Each lane starts with a sentinel that sorts lowest. It is the fallback previous smaller suffix
    # for every suffix in the lane, and it terminates the preceding lane.
    sentinels = offsets[:-1] + np.arange(len(lengths))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    lane_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)

    groups = _LyndonGroups(symbols, sentinels, lengths)
    steps = list(groups.descending())
    run_end = groups.prefix_end
    del groups

    # Each suffix is its group's Lyndon word, repeated one or more times, then a suffix from a lower
    # group. In ascending order that tail's rank is already known, and fewer repeats sort first.
    rank = np.zeros(len(symbols) + 1, np.int32)
    suffix_array = np.empty(len(symbols), np.int32)
    for members, slots in reversed(steps):
        tail_starts = run_end.take(members)
        run_keys = sentinels.take(lane_ids.take(members)) + (tail_starts - members)
        members = members.take((run_keys << 32 | rank.take(tail_starts)).argsort())
        rank.put(members, slots)
        suffix_array.put(slots, members)
    return np.delete(suffix_array - lane_ids - 1, sentinels)


class _LyndonGroups:
    """Suffixes grouped by a prefix that grows from one symbol to their longest Lyndon word.

    A group occupies consecutive suffix array slots, and its id is the lowest slot. Its members are
    stored by position in `roster`; stale entries for those that changed group are skipped on read.
    """

    def __init__(self, symbols: np.ndarray, sentinels: np.ndarray, lengths: np.ndarray):
        count = len(symbols)
        self.sentinels = sentinels
        self.top_slots = sentinels + lengths - 1
        self.prefix_end = np.arange(1, count + 1, dtype=np.int32)
        # Start of the longest prefix ending at each position. By the time that position's group
        # is processed, this is the nearest preceding suffix in the same or a lower group.
        self.previous = np.arange(-1, count, dtype=np.int32)
        self.group_of, self.group_ending_at = np.empty((2, count), np.int32)
        self.size, self.listed_at, self.listed = np.empty((3, count), np.int32)
        self.roster = np.empty(2 * count, np.int32)
        self.roster_length = 0

        by_symbol = np.empty(count, np.int32)
        for start, end in zip(sentinels.tolist(), (sentinels + lengths).tolist()):
            by_symbol[start:end] = symbols[start:end].argsort(kind="stable") + start
        is_group_start = np.diff(symbols.take(by_symbol), prepend=0) != 0
        is_group_start[sentinels] = True
        starts = is_group_start.nonzero()[0]
        self._open(starts, by_symbol, starts, np.diff(starts, append=count))

    def descending(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Finalize groups in descending order, yielding the members and slots of each step."""
        sentinels = self.sentinels
        groups = self.group_ending_at.take(self.top_slots)
        while (is_active := groups != sentinels).any():
            sentinels = sentinels[is_active]
            groups = groups[is_active]
            entry_counts = self.listed.take(groups)
            members = self.roster.take(
                concat_ranges(self.listed_at.take(groups), entry_counts)
            )
            members = members[
                self.group_of.take(members) == groups.repeat(entry_counts)
            ]
            yield members, concat_ranges(groups, self.size.take(groups)).astype(
                np.int32
            )
            self._promote(*self._extend_previous_smaller(members))
            groups = self.group_ending_at.take(groups - 1)

    def _extend_previous_smaller(
        self, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append each run of adjacent members to the prefix of its previous smaller suffix.

        Returns those suffixes and the number of members appended to each.
        """
        previous = self.previous.take(members)
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(previous[1:], members[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        parents = previous.take(boundaries[:-1])
        repeats = boundaries[1:] - boundaries[:-1]
        ends = self.prefix_end.take(members.take(boundaries[1:] - 1))
        if len(parents) < len(members):
            self.prefix_end.put(members, ends.repeat(repeats))
        self.prefix_end.put(parents, ends)
        self.previous.put(ends, parents)
        return parents, repeats

    def _promote(self, parents: np.ndarray, repeats: np.ndarray) -> None:
        """Move extended suffixes to new groups just above their old ones; more repeats rank higher."""
        keys = self.group_of.take(parents).astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        parents = parents.take(order)
        keys = keys.take(order)
        parent_groups = keys >> 32
        starts, moved_counts = find_runs(parent_groups)
        old_groups = parent_groups.take(starts)
        remaining_counts = self.size.take(old_groups) - moved_counts
        free_starts = old_groups + remaining_counts
        self.size.put(old_groups, remaining_counts)
        nonempty = remaining_counts.nonzero()[0]
        self.group_ending_at.put(
            free_starts.take(nonempty) - 1, old_groups.take(nonempty)
        )
        starts, sizes = find_runs(keys)
        self._open(
            concat_ranges(free_starts, moved_counts).take(starts),
            parents,
            starts,
            sizes,
        )

    def _open(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.roster[self.roster_length : self.roster_length + len(members)] = members
        self.listed_at.put(groups, starts + self.roster_length)
        self.roster_length += len(members)
        self.listed.put(groups, sizes)
        self.size.put(groups, sizes)
        self.group_ending_at.put(groups + sizes - 1, groups)
        self.group_of.put(members, groups.repeat(sizes))
