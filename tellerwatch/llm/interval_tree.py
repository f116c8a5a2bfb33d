"""Find maximal repeats in one bucket of a sparse suffix array.

The array is enhanced with the longest common prefix (LCP) lengths of adjacent suffixes, and a single stack-based
scan visits the LCP intervals bottom-up (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays", 2004). An interval cannot be extended to the right. Because the array is sparse, it may
still extend to the left, by different lengths for different members. Running the same scan over the reversed left
contexts finds where these extensions diverge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple


class Site(NamedTuple):
    """A suffix starting at offset `at` of `context`, a text segment that occurs `weight` times.

    The site owns the windows starting at offsets `first` through `last`. The context includes one byte before them,
    except at the start of a document. `clipped` is true if the document continues past the context. `owner`
    identifies the document if the context occurs in only one.
    """

    site: int
    context: bytes
    at: int
    first: int
    last: int
    clipped: bool
    weight: int
    owner: int | None


class Repeat(NamedTuple):
    """All sites that share the `before` bytes preceding their suffix and its first `after` bytes."""

    sites: list[Site]
    before: int
    after: int

    @property
    def left_maximal(self) -> bool:
        """Whether the preceding bytes differ across sites. If not, this is a continuation of a longer repeat."""
        return any(self.before < site.at or site.first == 0 for site in self.sites)

    @property
    def spans_documents(self) -> bool:
        """Whether the repeat occurs in more than one document."""
        return any(
            site.owner is None or site.owner != self.sites[0].owner
            for site in self.sites
        )

    @property
    def right_maximal(self) -> bool:
        """Whether the following bytes differ across sites. If not, the contexts were clipped before a mismatch."""
        return any(
            site.at + self.after < len(site.context) or not site.clipped
            for site in self.sites
        )


def find_repeats(sites: Sequence[Site], window_size: int) -> Iterator[Repeat]:
    """Yield repeats containing a `window_size`-byte window owned by their sites. `sites` must be sorted by suffix."""
    # Add a site twice if it occurs more than once, so that it forms an interval with itself.
    entries = [site for site in sites for _ in range(min(site.weight, 2))]
    suffixes = [site.context[site.at :] for site in entries]
    reversed_prefixes = [site.context[: site.at][::-1] for site in entries]
    for right_length, low, high in prefix_intervals(suffixes):
        ranks = sorted(range(low, high), key=reversed_prefixes.__getitem__)
        for left_length, start, stop in prefix_intervals(
            [reversed_prefixes[rank] for rank in ranks]
        ):
            if not _contains_owned_window(
                entries[ranks[start]], left_length, right_length, window_size
            ):
                continue
            members = ranks[start:stop]
            # Skip members that all fall in one child interval: they were already emitted with a longer common prefix.
            if (
                len(members) == len(ranks)
                or common_prefix(suffixes[min(members)], suffixes[max(members)])
                == right_length
            ):
                yield Repeat(
                    list(dict.fromkeys(map(entries.__getitem__, members))),
                    left_length,
                    right_length,
                )


def prefix_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield (length, low, high) for each maximal slice of `sorted_strings` sharing a prefix of that length."""
    return nested_intervals(starmap(common_prefix, pairwise(sorted_strings)))


def nested_intervals(lcp_lengths: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the same intervals as `prefix_intervals`, given only the LCP lengths of adjacent strings."""
    open_intervals: list[tuple[int, int]] = []
    for index, length in enumerate([*lcp_lengths, -1], start=1):
        low = index - 1
        while open_intervals and open_intervals[-1][0] > length:
            prefix_length, low = open_intervals.pop()
            yield prefix_length, low, index
        if not open_intervals or open_intervals[-1][0] < length:
            open_intervals.append((length, low))


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix in bytes."""
    if left == right:
        return len(left)
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def _contains_owned_window(
    site: Site, left_length: int, right_length: int, window_size: int
) -> bool:
    return max(site.first, site.at - left_length) <= min(
        site.last, site.at + right_length - window_size
    )
