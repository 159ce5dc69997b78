"""Top-k retrieval within one shard, without scoring every document.

Each term's posting list is sorted by descending impact. A document found in one list is looked up
in all the others, which also marks positions deep in those lists as seen. A list's best position is
the end of its contiguous prefix of seen positions. Scanning resumes right after it, and the impacts
there give an upper bound on the score of any unseen document that is tighter than one based on the
last scanned positions (Akbarinia, Pacitti and Valduriez, "Best Position Algorithms for Top-k
Queries", 2007).
"""

import numpy as np

from comarca.llm.batches import lengths_to_offsets

# Limits the size of the term-by-document matrix looked up in one batch.
_LOOKUPS_PER_STEP = 1 << 20


class ImpactLists:
    """A shard's concatenated posting lists, each ending in a zero-impact sentinel at ``ends``.

    Input postings must be grouped by term and sorted by ascending document within each term.
    """

    def __init__(self, sizes: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        term_ids = np.repeat(np.arange(len(sizes)), sizes)
        self.starts = lengths_to_offsets(sizes + 1)[:-1]
        self.ends = self.starts + sizes
        self._keys = term_ids << 32 | documents
        self._places = np.empty_like(term_ids)
        self._places[np.lexsort([-impacts, term_ids])] = (
            np.arange(len(term_ids)) + term_ids
        )
        self.documents, self.impacts = np.zeros(
            (2, len(term_ids) + len(sizes)), np.int64
        )
        self.documents[self._places], self.impacts[self._places] = documents, impacts

    def places_of(self, term_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return each document's position in each term's list, or the sentinel's if absent."""
        keys = term_ids[:, None] << 32 | documents
        key_idx = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        return np.where(
            self._keys[key_idx] == keys,
            self._places[key_idx],
            self.ends[term_ids, None],
        )


def top_k_documents(
    lists: ImpactLists, term_ids: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` documents by weighted sum of impacts and their scores, highest first.

    Ties go to the smaller document index. An unseen document could win a tie, so the search stops
    early only when the upper bound is strictly below the k-th score. The scan depth doubles on
    each iteration.
    """
    seen = np.zeros(len(lists.impacts), bool)
    cursors, ends = lists.starts[term_ids], lists.ends[term_ids]
    top_docs = scores = np.zeros(0, np.int64)
    scan_depth = k
    while (cursors < ends).any():
        if len(top_docs) == k and weights @ lists.impacts[cursors] < scores[-1]:
            break
        scan_positions = _expand_ranges(cursors, np.minimum(ends - cursors, scan_depth))
        new_docs = np.unique(lists.documents[scan_positions[~seen[scan_positions]]])
        for batch in np.array_split(
            new_docs, len(new_docs) * len(term_ids) // _LOOKUPS_PER_STEP + 1
        ):
            positions = lists.places_of(term_ids, batch)
            seen[positions] = True
            top_docs = np.append(top_docs, batch)
            scores = np.append(scores, weights @ lists.impacts[positions])
        top_idx = np.lexsort([top_docs, -scores])[:k]
        top_docs = top_docs[top_idx]
        scores = scores[top_idx]
        seen[ends] = False
        cursors += [
            seen[cursor : end + 1].argmin() for cursor, end in zip(cursors, ends)
        ]
        scan_depth *= 2
    return top_docs, scores


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
