"""Exact Jaccard similarity self-join on documents' word shingle sets.

1. Sort each set by corpus frequency and generate signatures from its prefix
   (``prefix_signatures``). Prune sets with too many corpus-unique shingles to have a match.
2. Deduplicate identical sets, keeping one representative of each.
3. Bucket representatives into bounded-size cells by their most frequent signature. A large group
   of near-duplicates then fills a few cells instead of producing one row per pair.
4. Send cells that share a signature to the same task to compute set intersection sizes. When only
   components are needed, skip comparisons between already connected cells of a large group.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from bestiary.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    pack,
    find_runs,
    to_list_array,
    unpack,
)
from bestiary.llm.components import connected_components, local_components
from bestiary.llm.documents import select_distinct_documents, deduplicate_by_doc_id
from bestiary.llm.prefix_signatures import PrefixScheme
from bestiary.llm.shingles import ShingleSets, map_counted_sets
from bestiary.llm.tasks import Columns, map_groups
from bestiary.operators.joins import lookup, adaptive_skew_join
from bestiary.operators.relational import aggregate, derive, spread
from bestiary.storage.scratch import materialize, materialize_and_release

MAX_CELL_DOCUMENTS = 512
# Within a task, shingles that occur in more than _MAX_SPARSE_HOLDERS sets are counted by matrix
# multiplication, in batches of _DENSE_COLUMNS shingles.
_MAX_SPARSE_HOLDERS, _DENSE_COLUMNS = 8, 2048


class JaccardJoin:
    """Self-join ``docs`` on ``shingle_words``-word shingles at a Jaccard ``similarity`` threshold.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    yields a single shingle of all its words. Shingles are compared by 64-bit hashes. The remaining
    arguments only affect performance: ``combination_levels`` (see ``PrefixScheme``),
    ``block_bytes`` (text per block) and ``cell_shingles`` (shingles per cell).

    Null or empty texts have no shingles and no matches. The threshold is inclusive. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the greatest text. Empty input
    produces no rows. Texts are never truncated, and other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        similarity: float = 0.8,
        combination_levels: tuple[int, ...] = (5, 10),
        block_bytes: int = 4 * 2**20,
        cell_shingles: int = 2**20,
    ):
        if shingle_words < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be in (0, 1]."
            )
        self._threshold = Fraction(similarity).limit_denominator(10**6)
        self._capacity = cell_shingles
        profiles = map_counted_sets(
            select_distinct_documents(docs),
            shingle_words,
            partial(
                _build_set_profiles, PrefixScheme(self._threshold, combination_levels)
            ),
            "doc_id bigint, size bigint, shared binary, signatures array<bigint>",
            block_bytes,
        )
        # A set can only have an exact duplicate if all of its shingles are shared.
        digest_expr = (
            "IF(size > 0 AND length(shared) = 8 * size, unhex(md5(shared)), NULL)"
        )
        self._profiles = materialize_and_release(derive(profiles, digest=digest_expr))
        digests = self._profiles.select("doc_id", "digest").dropna()
        representatives = aggregate(digests, ["digest"], "min(doc_id) AS first_id")
        with_representative = adaptive_skew_join(
            digests, representatives, ["digest"], "inner"
        )
        self._copies = materialize(
            with_representative.filter("doc_id > first_id").drop("digest")
        )
        self._postings = self._shared_signatures()

    def members(self) -> DataFrame:
        """Return ``n_shingles`` and ``representative_id`` for each ``doc_id``.

        The representative is the lowest id with an identical shingle set.
        """
        sizes = self._profiles.select("doc_id", "size")
        return lookup(sizes, self._copies, ["doc_id"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first_id, doc_id) AS representative_id",
        )

    def links(self) -> DataFrame:
        """Return distinct similar representative pairs: ``low_id``, ``high_id``, ``similarity``."""
        schema = "low_id bigint, high_id bigint, similarity double"
        return self._verify(
            derive(self._postings, seeks="true"), _emit_similar_pairs, schema
        )

    def components(self, scouts: int = 4096) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` (the lowest reachable id) for each ``doc_id``.

        When more than ``scouts`` documents share a signature, the first pass compares a sample of
        about that size with the rest, which connects most of the group. A second pass compares the
        documents still outside the group's largest component. Skipped pairs are already connected,
        so the result is exact.
        """
        is_sampled = f"(xxhash64(doc_id, 0) & {2**40 - 1}) / {2**40} * crowd < {scouts}"
        roots = connected_components(
            self._forests(derive(self._postings, seeks=is_sampled))
        )
        frequent_postings = self._postings.filter(f"crowd > {scouts}")
        if not frequent_postings.isEmpty():
            unresolved_postings = materialize(
                _flag_probe_postings(frequent_postings, roots)
            )
            roots = connected_components(
                roots.union(self._forests(unresolved_postings))
            )
        representative_roots = roots.toDF("representative_id", "root")
        return lookup(
            self.members(), representative_roots, ["representative_id"]
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative_id) AS component_id"
        )

    def _shared_signatures(self) -> DataFrame:
        """Build postings for signatures shared by multiple representatives.

        The columns are ``doc_id``, ``load``, ``signature`` and ``crowd`` (signature frequency).
        """
        profiles = self._profiles.select("doc_id", "size", "signatures").filter(
            "size(signatures) > 0"
        )
        postings = lookup(profiles, self._copies, ["doc_id"], "left_anti").selectExpr(
            "doc_id",
            f"greatest(size, {self._capacity // MAX_CELL_DOCUMENTS}) AS load",
            "explode(signatures) AS signature",
        )
        frequencies = aggregate(postings, ["signature"], "count(*) AS crowd").filter(
            "crowd > 1"
        )
        return materialize_and_release(
            adaptive_skew_join(postings, frequencies, ["signature"], "inner")
        )

    def _forests(self, postings: DataFrame) -> DataFrame:
        """Return spanning forest edges, at most one per document in each comparison batch."""
        edges = self._verify(
            postings, _emit_spanning_edges, "node bigint, parent bigint"
        )
        return materialize_and_release(edges)

    def _verify(
        self, postings: DataFrame, emit: Callable[["_Meeting"], Columns], schema: str
    ) -> DataFrame:
        """Compare each probe document (flagged by ``seeks``) with all others sharing the signature."""
        assignments = materialize(_assign_cells(postings, self._capacity))
        cell_postings = postings.join(assignments, "doc_id")
        index = aggregate(
            cell_postings, ["signature", "cell", "cell_load"], "any(seeks) AS seeks"
        )
        batch_docs = _plan_cell_comparisons(index, self._capacity).join(
            assignments.drop("cell_load"), "cell"
        )
        sets = self._profiles.select("doc_id", "size", "shared").filter(
            "length(shared) > 0"
        )
        partitioned = spread(
            batch_docs.join(sets.hint("merge"), "doc_id"), "host", "turn"
        )
        threshold = self._threshold
        return map_groups(
            partitioned,
            ["host", "turn"],
            lambda rows: emit(_Meeting(rows, threshold)),
            schema,
        )


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row with the lowest id in each component, preserving all columns."""
    duplicate_ids = materialize(
        components.filter("component_id < doc_id").select("doc_id")
    )
    unique_docs = deduplicate_by_doc_id(docs.filter("doc_id IS NOT NULL"))
    rows = unique_docs.select("doc_id", struct("*").alias("row"))
    return lookup(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _build_set_profiles(
    scheme: PrefixScheme,
    doc_ids: pa.ChunkedArray,
    sets: ShingleSets,
    levels: np.ndarray,
) -> Columns:
    """Return each set's size, plus its shared shingles and signatures if it can have a match."""
    levels = levels[sets.members]
    counts = np.bincount(sets.owners[levels > 0], minlength=len(doc_ids))
    counts[counts < scheme.least_overlap(sets.sizes)] = 0
    indices = np.flatnonzero((levels > 0) & (counts > 0)[sets.owners])
    indices = indices[np.lexsort((levels[indices], sets.owners[indices]))]
    shingles = sets.distinct[sets.members[indices]]
    signatures, signature_counts = scheme.signatures(
        sets.sizes, sets.owners[indices], shingles, levels[indices]
    )
    return {
        "doc_id": doc_ids,
        "size": sets.sizes,
        "shared": pack(shingles, counts),
        "signatures": to_list_array(signatures.view(np.int64), signature_counts),
    }


def _flag_probe_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings of signatures that span multiple components.

    Postings outside the signature's largest component are flagged as probes (``seeks``).
    """
    with_roots = derive(
        lookup(postings, roots.toDF("doc_id", "root"), ["doc_id"]),
        root="coalesce(root, doc_id)",
    )
    largest = aggregate(
        aggregate(with_roots, ["signature", "root"], "count(*) AS size"),
        ["signature"],
        "max_by(root, struct(size, root)) AS largest",
        "count(*) AS components",
    )
    unresolved = adaptive_skew_join(
        with_roots, largest.filter("components > 1"), ["signature"], "inner"
    )
    return unresolved.selectExpr(*postings.columns, "root != largest AS seeks")


def _assign_cells(postings: DataFrame, capacity: int) -> DataFrame:
    """Assign each document a ``cell`` by its most frequent signature, salted to fit ``capacity``.

    Probe documents are bucketed separately so that few cells trigger comparisons.
    """
    key_expr = (
        "xxhash64(max_by(signature, struct(crowd, signature)), any(seeks)) AS favourite"
    )
    bucket_keys = aggregate(postings, ["doc_id", "load"], key_expr)
    bucket_loads = aggregate(bucket_keys, ["favourite"], "sum(load) AS total")
    return adaptive_skew_join(
        bucket_keys, bucket_loads, ["favourite"], "inner"
    ).selectExpr(
        "doc_id",
        f"xxhash64(favourite, pmod(xxhash64(doc_id), ceil(total / {capacity}))) AS cell",
        f"total DIV ceil(total / {capacity}) AS cell_load",
    )


def _plan_cell_comparisons(index: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``cell`` to comparison batches, keyed by ``host`` cell and batch number ``turn``.

    In each candidate pair, the cell with the higher load is the host. The cells paired with a host
    are split into batches of about one cell's capacity. The host's own sets are compared with each
    other in the first batch.
    """
    cells = index.selectExpr("signature", "seeks", "struct(cell_load, cell) AS other")
    probe_cells = cells.filter("seeks").selectExpr("signature", "other AS seeker")
    pairs = probe_cells.join(cells, "signature").selectExpr(
        "greatest(seeker, other).cell AS host", "least(seeker, other) AS guest"
    )
    running_load = (
        "sum(cell_load) OVER (PARTITION BY host ORDER BY cell_load DESC, cell DESC)"
    )
    batches = derive(
        pairs.select("host", "guest.*").distinct(),
        turn=f"({running_load} - cell_load) DIV {capacity}",
    )
    return batches.selectExpr(
        "host", "turn", "explode(array(host, cell)) AS cell"
    ).distinct()


class _Meeting:
    """Similar pairs in one comparison batch, stored as row indices ``first`` and ``second``."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        rows = rows.sort_by("doc_id")
        self.ids = rows["doc_id"].to_numpy()
        sizes = rows["size"].to_numpy()
        is_host = rows["cell"].to_numpy() == rows["host"][0].as_py()
        host_indices = np.flatnonzero(is_host)
        overlaps = _count_shared_shingles(*unpack(rows["shared"], np.uint64), is_host)
        union_sizes = sizes[host_indices, None] + sizes - overlaps
        is_first_batch = rows["turn"][0].as_py() == 0
        is_candidate = ~is_host | is_first_batch & (
            host_indices[:, None] < np.arange(len(rows))
        )
        is_match = is_candidate & (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        host_rows, self.second = np.nonzero(is_match)
        self.first = host_indices[host_rows]
        self.similarities = overlaps[is_match] / union_sizes[is_match]


def _count_shared_shingles(
    shingles: np.ndarray, counts: np.ndarray, is_host: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set in the host cell shares with every other set."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = counts_to_row_indices(counts)[order]
    _, doc_freqs = find_runs(shingles)
    is_common = np.repeat(doc_freqs > _MAX_SPARSE_HOLDERS, doc_freqs)
    overlaps = np.zeros((is_host.sum(), len(counts)), np.int64)
    host_rows = is_host.cumsum() - 1

    rare_shingles = shingles[~is_common]
    rare_set_ids = set_ids[~is_common]
    for shift in range(1, min(doc_freqs.max(), _MAX_SPARSE_HOLDERS)):
        matches = np.flatnonzero(rare_shingles[shift:] == rare_shingles[:-shift])
        pair = rare_set_ids[matches], rare_set_ids[matches + shift]
        for left, right in (pair, pair[::-1]):
            flat_indices = (host_rows[left] * len(counts) + right)[is_host[left]]
            np.add.at(overlaps.ravel(), flat_indices, 1)

    doc_freqs = doc_freqs[doc_freqs > _MAX_SPARSE_HOLDERS]
    set_ids = set_ids[is_common]
    offsets = counts_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _DENSE_COLUMNS):
        batch_freqs = doc_freqs[start : start + _DENSE_COLUMNS]
        matrix = np.zeros((len(counts), len(batch_freqs)), np.float32)
        matrix[
            set_ids[offsets[start] : offsets[start + len(batch_freqs)]],
            counts_to_row_indices(batch_freqs),
        ] = 1
        overlaps += (matrix[is_host] @ matrix.T).astype(np.int64)
    return overlaps


def _emit_similar_pairs(meeting: _Meeting) -> Columns:
    low_ids, high_ids = np.sort(
        [meeting.ids[meeting.first], meeting.ids[meeting.second]], axis=0
    )
    return {"low_id": low_ids, "high_id": high_ids, "similarity": meeting.similarities}


def _emit_spanning_edges(meeting: _Meeting) -> Columns:
    """Emit an edge from each non-root document to the lowest id reachable within this batch."""
    roots = meeting.ids[
        local_components(len(meeting.ids), meeting.first, meeting.second)
    ]
    has_parent = roots < meeting.ids
    return {"node": meeting.ids[has_parent], "parent": roots[has_parent]}
