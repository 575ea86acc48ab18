"""Score toxicity with a weighted k-nearest-neighbour (k-NN) vote on TF-IDF cosine similarity.

A toxic text consists mostly of ordinary words, so plain TF-IDF would find neighbours by topic
rather than tone. The vectors include every term in the labelled examples, but weight each by its
*relevance*: the probability, given the labels, that the term is associated with the toxic or the
clean class. Relevance is never zero, so a text with no discriminative terms still matches its
duplicates. An extra catch-all term counts every word, which limits the impact of a single stray
word. Document frequencies are computed over the whole corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from bestiary.llm.arrays import (
    count_pairs,
    mix_hash,
    counts_to_row_indices,
    pack,
    concat_ranges,
    find_runs,
    to_list_array,
    unpack,
)
from bestiary.llm.block_max import BlockMaxIndex, Vector, SparseVectors
from bestiary.llm.documents import (
    TEXT_EXPR,
    select_distinct_documents,
    select_text_rows,
)
from bestiary.llm.jaccard_join import JaccardJoin
from bestiary.llm.labels import sample_labels
from bestiary.llm.shared import SharedValue, share
from bestiary.llm.tasks import (
    Columns,
    map_batches,
    map_chunks,
    iter_text_chunks,
    make_text_udf,
)
from bestiary.llm.words import Words
from bestiary.operators.relational import aggregate
from bestiary.storage.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_and_release,
    scratch_path,
    scratch_scope,
)

# Prefixes of longer words are also terms, so evidence is shared between words with the same stem.
STEM_BYTES = (5, 7)
# How many times more frequent a discriminative term is in one class, and the prior odds of one.
_TELLING_RATE_RATIO, _TELLING_ODDS = 20, 1e-4
# Vote weight of the prior (the toxic rate of texts without neighbours). An exact match weighs 1.
_PRIOR_WEIGHT = 0.1
_FAMILY_SHINGLE_WORDS, _FAMILY_SIMILARITY = 5, 0.7
_PREDICTION_SCHEMA = (
    "struct<score: double, "
    "evidence: array<struct<example_id: bigint, similarity: double, toxic: boolean>>>"
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 25,
    max_examples: int = 20_000,
) -> "ToxicityModel":
    """Fit a calibrated k-NN model on the documents listed in ``labels`` (``doc_id``, ``toxic``).

    The model is an index of at most ``max_examples`` unpruned vectors. Only the executors build and
    read it, and it is valid only as long as its scratch storage exists. Exact and near duplicates
    with the same label are reduced to one example. Null labels are ignored. If no document is
    labelled, the model scores every text 0.5.
    """
    texts = select_text_rows(docs)
    index_path = scratch_path(docs.sparkSession, "toxicity")

    def build_examples() -> DataFrame:
        return map_chunks(
            _deduplicate_examples(
                texts, sample_labels(texts, labels, "toxic", max_examples)
            ),
            _count_example_terms,
            "doc_id bigint, label boolean, n_words bigint, terms array<bigint>, counts array<int>",
        )

    with scratch_scope(docs.sparkSession):
        checkpoint = RollingCheckpoint(docs.sparkSession)
        examples = checkpoint.store(build_examples)
        vocabulary = _Vocabulary.weighed_on(texts, _compute_term_weights(examples))
        vectors = checkpoint.store(
            map_batches,
            examples,
            lambda batches: map(vocabulary.value.example_vectors, batches),
            "doc_id bigint, label boolean, terms binary, weights binary",
        )
        knn = share(
            vectors,
            lambda table: _Voters.of(table, vocabulary.value, neighbours),
            index_path,
        )
        return ToxicityModel(knn, vectors)


def score_toxicity(docs: DataFrame, model: "ToxicityModel") -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and ``evidence`` for each row with a non-null id.

    The evidence lists the nearest examples (``example_id``, ``similarity``, ``toxic``), with ties
    broken by lowest id. The score depends only on the text, so duplicate rows get the same score.
    A text that is null, empty or shares no term with any example has no evidence and gets the
    score of examples without close neighbours. Empty input returns no rows. Texts are never
    truncated, and other columns are ignored.
    """
    prediction = model.verdict(docs.sparkSession)("text").alias("verdict")
    return (
        select_text_rows(docs)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def drop_toxic(docs: DataFrame, model: "ToxicityModel", threshold: float) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(
        model.verdict(docs.sparkSession)(expr(TEXT_EXPR))["score"] < threshold
    )


class ToxicityModel:
    """A k-NN index of examples and the calibration curve that maps votes to probabilities."""

    def __init__(self, knn: SharedValue["_Voters"], entries: DataFrame):
        self._voters = knn
        labels = (
            entries.select("doc_id", "label")
            .toArrow()
            .sort_by("doc_id")["label"]
            .to_numpy()
        )
        votes = map_batches(
            entries.filter("length(terms) > 0"),
            lambda batches: map(knn.value.poll_examples, batches),
            "example bigint, toxic double, total double",
        ).toArrow()
        toxic_votes, total_votes = (
            np.bincount(
                votes["example"].to_numpy(), votes[name].to_numpy(), len(labels)
            )
            for name in ("toxic", "total")
        )
        prior_fractions = _PRIOR_WEIGHT / (total_votes + _PRIOR_WEIGHT)
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        self._prior = (prior_fractions[labels].sum() + base_rate) / (
            prior_fractions.sum() + 1
        )
        raw_scores = self._toxic_share(toxic_votes, total_votes)
        if labels.any() and not labels.all():
            # Synthetic points at 0 and 1 anchor the curve when no example has a close neighbour.
            self._curve = _fit_sigmoid(
                np.append(raw_scores, [0, 1]), np.append(labels, [False, True])
            )
        else:
            # With only one class the votes carry no signal, so fit a constant.
            self._curve = _fit_sigmoid(np.zeros(len(labels)), labels)

    def verdict(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a UDF that maps a text column to a struct of ``score`` and ``evidence``."""
        return make_text_udf(spark, self.score_chunk, _PREDICTION_SCHEMA)

    def score_chunk(self, texts: pa.Array) -> pa.StructArray:
        """Return the score and evidence for each text in a chunk."""
        knn = self._voters.value
        matches = knn.index.nearest(knn.vocabulary.vectors(texts), knn.neighbours)
        raw_scores = self._toxic_share(*knn.tally(matches, len(texts)))
        scores = _sigmoid(np.polyval(self._curve, raw_scores))
        examples = pa.StructArray.from_arrays(
            [knn.ids[matches.column], matches.weight, knn.labels[matches.column]],
            ["example_id", "similarity", "toxic"],
        )
        evidence = to_list_array(
            examples, np.bincount(matches.row, minlength=len(texts))
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    def _toxic_share(
        self, toxic_votes: np.ndarray, total_votes: np.ndarray
    ) -> np.ndarray:
        return (toxic_votes + _PRIOR_WEIGHT * self._prior) / (
            total_votes + _PRIOR_WEIGHT
        )


@dataclass(frozen=True)
class _Voters:
    """A k-NN index of examples, ordered by id. The nearest ``neighbours`` vote on each text."""

    vocabulary: "_Vocabulary"
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def of(
        cls, entries: pa.Table, vocabulary: "_Vocabulary", neighbours: int
    ) -> "_Voters":
        """Build the index from the example vectors."""
        sorted_labels = entries.select(["doc_id", "label"]).sort_by("doc_id")
        ids, labels = (column.to_numpy() for column in sorted_labels.columns)
        index = BlockMaxIndex(lambda: _read_vectors(entries, ids), len(vocabulary.idf))
        return cls(vocabulary, index, ids, labels, neighbours)

    def tally(
        self, matches: SparseVectors, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the toxic and total votes per text, weighting each by its similarity cubed."""
        weights = matches.weight**3
        toxic_votes = np.bincount(
            matches.row, weights * self.labels[matches.column], n_texts
        )
        return toxic_votes, np.bincount(matches.row, weights, n_texts)

    def poll_examples(self, entries: pa.RecordBatch) -> Columns:
        """Compute leave-one-out votes, treating each example as an unseen text."""
        example_indices = np.searchsorted(self.ids, entries["doc_id"].to_numpy())
        terms, sizes = unpack(entries["terms"], np.int32)
        weights, _ = unpack(entries["weights"], np.float32)
        matches = self.index.nearest(
            SparseVectors(counts_to_row_indices(sizes), terms, weights),
            self.neighbours + 1,
        )
        non_self = np.flatnonzero(example_indices[matches.row] != matches.column)
        non_self = non_self[
            concat_ranges(0, find_runs(matches.row[non_self])[1]) < self.neighbours
        ]
        toxic_votes, total_votes = self.tally(
            SparseVectors(*(field[non_self] for field in matches)), len(example_indices)
        )
        return {"example": example_indices, "toxic": toxic_votes, "total": total_votes}


class _TermWeights(NamedTuple):
    """Sorted hashes of all terms in the examples, with their relevance weights."""

    terms: np.ndarray
    relevance: np.ndarray


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted term hashes with relevance and IDF. The last IDF entry is for the catch-all term."""

    terms: np.ndarray
    relevance: np.ndarray
    idf: np.ndarray

    @classmethod
    def weighed_on(
        cls, texts: DataFrame, term_weights: SharedValue[_TermWeights]
    ) -> SharedValue["_Vocabulary"]:
        """Build the vocabulary with IDF over all ``texts``. Tasks emit one row per term seen."""

        def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> list[Columns]:
            terms = term_weights.value.terms
            counts = np.zeros(len(terms) + 1, np.int64)
            for chunk in iter_text_chunks(batches):
                np.add.at(
                    counts, _count_terms(Words.folded(chunk["text"]), terms).column, 1
                )
                counts[-1] += len(chunk)
            return [{"term": np.flatnonzero(counts), "texts": counts[counts > 0]}]

        def build_vocabulary(totals: pa.Table) -> "_Vocabulary":
            terms, relevance = term_weights.value
            counts = np.zeros(len(terms) + 1)
            counts[totals["term"].to_numpy()] = totals["texts"].to_numpy()
            idf = 1 + np.log((1 + counts[-1]) / (1 + counts))
            return cls(terms, relevance, idf.astype(np.float32))

        partial_counts = map_batches(
            texts.select("text"), count_doc_frequencies, "term int, texts bigint"
        )
        totals = aggregate(partial_counts, ["term"], "sum(texts) AS texts")
        return share(materialize_and_release(totals), build_vocabulary)

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Convert texts to L2-normalised vectors."""
        words = Words.folded(texts)
        return self._unit_vectors(_count_terms(words, self.terms), words.counts)

    def example_vectors(self, examples: pa.RecordBatch) -> Columns:
        """Convert the examples' precomputed term counts to L2-normalised vectors."""
        terms = _lookup_term_indices(
            examples["terms"].flatten().to_numpy().view(np.uint64), self.terms
        )
        rows = examples["terms"].value_parent_indices().to_numpy()
        counts = SparseVectors(rows, terms, examples["counts"].flatten().to_numpy())
        vectors = self._unit_vectors(counts, examples["n_words"].to_numpy())
        sizes = np.bincount(vectors.row, minlength=len(examples))
        return {
            "doc_id": examples["doc_id"],
            "label": examples["label"],
            "terms": pack(vectors.column.astype(np.int32), sizes),
            "weights": pack(vectors.weight.astype(np.float32), sizes),
        }

    def _unit_vectors(
        self, counts: SparseVectors, n_words: np.ndarray
    ) -> SparseVectors:
        """Add the catch-all term, weight by TF-IDF and relevance, and L2-normalise.

        The catch-all term dampens discriminative terms and is negligible in a text that has none.
        """
        starts, _ = find_runs(counts.row)
        relevance = self.relevance[counts.column].astype(float)
        relevance = np.insert(
            relevance, starts, np.maximum.reduceat(relevance, starts) ** 2
        )
        catch_all = SparseVectors(
            counts.row[starts], len(self.idf) - 1, n_words[counts.row[starts]]
        )
        row, term, count = (
            np.insert(field, starts, extra) for field, extra in zip(counts, catch_all)
        )
        weights = (1 + np.log(count)) * self.idf[term] * relevance
        return SparseVectors(
            row, term, weights / np.sqrt(np.bincount(row, weights**2))[row]
        )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    text_indices = [words.owners]
    hashes = [words.hashes]
    for size in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        text_indices.append(words.owners[long_words])
        hashes.append(
            mix_hash(
                words.hash_bytes(
                    words.starts[long_words], np.full(len(long_words), size)
                )
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes)


def _lookup_term_indices(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``terms``, or -1 if it is missing."""
    if not len(terms):
        return np.full(len(hashes), -1)
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    # Search in sorted order for better CPU cache locality.
    order = np.argsort(distinct)
    indices = np.empty(len(distinct), np.int64)
    indices[order] = np.searchsorted(terms, distinct[order])
    indices[terms.take(indices, mode="clip") != distinct] = -1
    return indices.take(encoded.indices.to_numpy())


def _count_terms(words: Words, terms: np.ndarray) -> SparseVectors:
    text_indices, hashes = _extract_terms(words)
    term_indices = _lookup_term_indices(hashes, terms)
    return SparseVectors(
        *count_pairs(text_indices[term_indices >= 0], term_indices[term_indices >= 0])
    )


def _count_example_terms(chunk: pa.RecordBatch) -> Columns:
    """Count the occurrences of every term in each text."""
    words = Words.folded(chunk["text"])
    text_indices, hashes = _extract_terms(words)
    distinct, term_indices = np.unique(hashes, return_inverse=True)
    text_indices, term_indices, counts = count_pairs(text_indices, term_indices)
    sizes = np.bincount(text_indices, minlength=len(chunk))
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "n_words": words.counts,
        "terms": to_list_array(distinct[term_indices].view(np.int64), sizes),
        "counts": to_list_array(counts.astype(np.int32), sizes),
    }


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the lowest ``doc_id`` per ``label`` in each cluster of Jaccard near duplicates.

    Otherwise every word of a heavily duplicated toxic text would appear to indicate toxicity.
    """
    labelled = materialize(
        select_distinct_documents(texts.join(labels, "doc_id", "left_semi"))
    )
    clusters = JaccardJoin(
        labelled, _FAMILY_SHINGLE_WORDS, _FAMILY_SIMILARITY
    ).components()
    members = clusters.join(labels, "doc_id")
    representatives = materialize(
        aggregate(members, ["component_id", "label"], "min(doc_id) AS doc_id")
    )
    return labelled.join(
        representatives.select("doc_id", "label").hint("broadcast"), "doc_id"
    )


def _compute_term_weights(examples: DataFrame) -> SharedValue[_TermWeights]:
    """Compute each term's relevance from the number of toxic and clean examples containing it."""

    def build_weights(class_counts: pa.Table) -> _TermWeights:
        hashes, n_toxic, n_clean = (
            column.to_numpy() for column in class_counts.columns
        )
        terms = hashes.view(np.uint64)
        relevance = _term_relevance(n_toxic, n_clean).astype(np.float32)
        order = np.argsort(terms)
        return _TermWeights(terms[order], relevance[order])

    class_counts = aggregate(
        examples.selectExpr("explode(terms) AS term", "label"),
        ["term"],
        "int(count_if(label)) AS toxic",
        "int(count_if(NOT label)) AS clean",
    )
    return share(materialize_and_release(class_counts), build_weights)


def _term_relevance(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each term is discriminative, given its class counts.

    A small offset, lower for more frequent terms, keeps every weight above zero.
    """
    toxic_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    ratio = _TELLING_RATE_RATIO
    toxic_log_ratio, clean_log_ratio = (
        count * np.log(ratio) - (n_toxic + n_clean) * np.log1p((ratio - 1) * base_rate)
        for count, base_rate in ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
    )
    posterior = _sigmoid(
        np.logaddexp(toxic_log_ratio, clean_log_ratio) + np.log(_TELLING_ODDS)
    )
    return posterior + _TELLING_ODDS / (n_toxic + n_clean)


def _read_vectors(entries: pa.Table, ids: np.ndarray) -> Iterator[Vector]:
    """Yield each non-empty stored vector with its index in the sorted ``ids``."""
    indices = np.searchsorted(ids, entries["doc_id"].to_numpy()).tolist()
    for index, terms, weights in zip(indices, entries["terms"], entries["weights"]):
        if packed := terms.as_py():
            yield index, np.frombuffer(packed, np.int32), np.frombuffer(
                weights.as_py(), np.float32
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_sigmoid(raw_scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept using Newton's method with step halving."""
    n_toxic, n_clean = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.stack([raw_scores, np.ones(len(raw_scores))], axis=1)

    def loss(coeffs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ coeffs) - targets * (inputs @ coeffs))

    coeffs = np.zeros(2)
    while True:
        scores = _sigmoid(inputs @ coeffs)
        hessian = inputs.T @ (inputs * (scores * (1 - scores))[:, None])
        step = np.linalg.pinv(hessian, 1e-12) @ inputs.T @ (scores - targets)
        next_coeffs = min(
            (coeffs - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(coeffs) - loss(next_coeffs) < 1e-9:
            return coeffs
        coeffs = next_coeffs
