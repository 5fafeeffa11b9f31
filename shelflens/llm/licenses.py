"""Detect each file's license from its own text, or inherit it from the nearest ancestor directory's license file.

A license notice can appear anywhere in a text. Candidates and templates are sparse TF-IDF vectors of unigrams and
bigrams, compared by cosine similarity using an inverted index of the templates. The similarity is bounded above by the
fraction of a vector's norm that comes from template terms, so every sentence whose bound reaches the threshold is a
candidate. To capture headers and full license texts, runs of such sentences are also candidates, as are runs of
sentences made up mostly of template words.

Licenses in the same family differ by only a word or two, which barely affects cosine similarity: "CC BY-NC-SA 3.0" is
close to "CC BY-SA 4.0". A template therefore matches only if the candidate contains every license name term in the
template and no qualifier that the template lacks. A candidate that is similar to a family but matches none of its
members is reported as an unknown license, as is an unrecognized SPDX tag.

Texts are read once and never shuffled. Inheritance is resolved once per directory, by joining each directory's
ancestors to the directories that contain a license file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import (
    lengths_to_offsets,
    find,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from shelflens.llm.corpus import select_texts
from shelflens.llm.license_templates import (
    STOP_WORDS,
    LICENSE_NAMES,
    QUALIFIERS,
    SPDX_TAG,
    TEMPLATES,
)
from shelflens.llm.tasks import make_text_udf
from shelflens.llm.words import WordBatch, hash_ngrams, term_counts
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.sources.workspace import materialize

# Matches file names such as LICENSE, COPYING.LESSER, LICENSE-2.0.txt, LICENSE.APACHE and MIT-LICENSE.md.
_LICENSE_FAMILY_PATTERN = r"(apache|bsd|mit|isc|mpl|[al]?gpl|lesser|lib)v?[\d.]*"
LICENSE_FILE_PATTERN = rf"(?i)^({_LICENSE_FAMILY_PATTERN}[-_])?((un)?licen[sc]e|copying|copyright)(-[\w.-]*|[._]{_LICENSE_FAMILY_PATTERN})?(\.(txt|md|rst))?$"
UNRECOGNISED_LICENSE = "NOASSERTION"

Templates = Sequence[tuple[str, str]]

_NOTICE_SCHEMA = "struct<license: string, similarity: double>"
_SIMILARITY_DECIMALS = 9
_CANDIDATES_PER_BATCH = 4096


class DistinguishingTerms:
    """Required and forbidden terms that distinguish each template's license from others in its family."""

    def __init__(self, templates: Templates) -> None:
        required, forbidden, families = zip(
            *(self._of_template(*template) for template in templates)
        )
        terms = sorted(set().union(*required, *forbidden), key=self._hash)
        self._terms = np.array(list(map(self._hash, terms)), np.int64)
        self._needed, self._barred, self._family = (
            np.float32([[term in term_set for term_set in sets] for term in terms])
            for sets in (required, forbidden, families)
        )

    def compare(
        self, terms: np.ndarray, candidate_ids: np.ndarray, num_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two candidate-by-template masks: term constraints satisfied, and license family mentioned."""
        positions, term_ids = find(terms, self._terms)
        has_term = np.zeros((num_candidates, len(self._terms)), np.float32)
        has_term[candidate_ids[positions], term_ids] = 1
        return (
            1 - has_term
        ) @ self._needed + has_term @ self._barred == 0, has_term @ self._family > 0

    @staticmethod
    def _of_template(
        spdx_id: str, template_text: str
    ) -> tuple[set[str], set[str], set[str]]:
        """Return a template's required terms, forbidden terms and family terms (first words of the license's names)."""
        words, *names = (
            re.findall("[a-z0-9]+", text.lower())
            for text in (template_text, spdx_id, *LICENSE_NAMES.get(spdx_id, ()))
        )
        names = [[word for word in name if word not in STOP_WORDS] for name in names]
        terms, *name_terms = (
            {*tokens, *map(" ".join, pairwise(tokens))} for tokens in (words, *names)
        )
        return (
            terms & set().union(*name_terms),
            set(QUALIFIERS) - terms,
            terms & {word for name in names for word in name[:1]},
        )

    @staticmethod
    def _hash(term: str) -> int:
        hashes = WordBatch.terms(pa.array([term])).hashes()
        return term_counts(hashes if len(hashes) == 1 else hash_ngrams(hashes, 2), 0)[
            0
        ].item()


class TemplateIndex:
    """Inverted index of the templates' L2-normalized TF-IDF vectors. Out-of-vocabulary terms have an IDF of 1."""

    def __init__(self, templates: Templates) -> None:
        licenses, texts = zip(*templates)
        self._licenses = pa.array([*licenses, UNRECOGNISED_LICENSE])
        self._distinctions = DistinguishingTerms(templates)
        words = WordBatch.terms(pa.array(texts))
        hashes = words.hashes()
        self._vocabulary = np.unique(hashes)
        terms, self._template, tf = _term_frequencies(hashes, words.rows)
        self._lists = run_offsets(terms)
        self._terms, self._idf = terms[self._lists[:-1]], 1 + np.log(
            len(templates) / np.diff(self._lists)
        )
        weights = tf * self._idf[offsets_to_parent_indices(self._lists)]
        self._norms = np.sqrt(np.bincount(self._template, weights**2, len(templates)))
        self._weight = weights / self._norms[self._template]

    def notices(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return the best license notice in each text, ranking matches by cosine similarity times template norm."""
        words = WordBatch.terms(texts)
        hashes = words.hashes()
        unknown_id = len(self._norms)
        starts, lengths = self._candidates(words, hashes, threshold)
        template_ids = np.zeros(len(starts), np.int64)
        cosine = np.zeros(len(starts))
        family_cosine = np.zeros(len(starts))
        for offset in range(0, len(starts), _CANDIDATES_PER_BATCH):
            batch = slice(offset, offset + _CANDIDATES_PER_BATCH)
            accepted, related = self._cosines(
                hashes[concat_ranges(starts[batch], lengths[batch])], lengths[batch]
            )
            template_ids[batch], cosine[batch], family_cosine[batch] = (
                accepted.argmax(1),
                accepted.max(1),
                related.max(1),
            )
        ranked = np.lexsort(
            (starts, -cosine * self._norms[template_ids], words.rows[starts])
        )
        ranked = ranked[cosine[ranked] >= threshold]
        best = ranked[run_offsets(words.rows[starts[ranked]])[:-1]]

        license_ids = np.where(pc.match_substring(texts, SPDX_TAG), unknown_id, -1)
        license_ids[words.rows[starts[family_cosine >= threshold]]] = unknown_id
        similarity = np.zeros(len(texts))
        license_ids[words.rows[starts[best]]], similarity[words.rows[starts[best]]] = (
            template_ids[best],
            cosine[best],
        )
        fields = [
            self._licenses.take(license_ids.clip(0)),
            pa.array(similarity, mask=license_ids == unknown_id),
        ]
        return pa.StructArray.from_arrays(
            fields, ["license", "similarity"], mask=pa.array(license_ids < 0)
        )

    def _candidates(
        self, words: WordBatch, hashes: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length, in words, of each candidate passage."""
        offsets = words.sentence_bounds()
        _, sentence_ids, weights, in_vocab, _ = self._unit_vectors(
            hashes, np.diff(offsets)
        )
        upper_bound = np.sqrt(
            np.bincount(
                sentence_ids[in_vocab], weights[in_vocab] ** 2, len(offsets) - 1
            )
        )
        may_match = upper_bound + 10.0**-_SIMILARITY_DECIMALS >= threshold
        mostly_in_vocab = np.diff(
            np.searchsorted(find(hashes, self._vocabulary)[0], offsets)
        ) * 2 >= np.diff(offsets)
        starts = [np.flatnonzero(may_match)]
        stops = [np.flatnonzero(may_match) + 1]
        for mask in (may_match, mostly_in_vocab):
            runs = run_offsets(2 * words.rows[offsets[:-1]] + mask)
            long_runs = np.flatnonzero(mask[runs[:-1]] & (np.diff(runs) > 1))
            starts.append(runs[long_runs])
            stops.append(runs[long_runs + 1])
        word_starts = offsets[np.concatenate(starts)]
        return word_starts, offsets[np.concatenate(stops)] - word_starts

    def _unit_vectors(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute a sparse, L2-normalized TF-IDF vector for each passage.

        Returns the term, passage ID and weight of every entry, then the positions and term IDs of the entries whose
        term occurs in a template.
        """
        terms, passage_ids, weights = _term_frequencies(
            hashes, offsets_to_parent_indices(lengths_to_offsets(lengths))
        )
        in_vocab, term_ids = find(terms, self._terms)
        weights[in_vocab] *= self._idf[term_ids]
        weights /= np.sqrt(np.bincount(passage_ids, weights**2))[passage_ids]
        return terms, passage_ids, weights, in_vocab, term_ids

    def _cosines(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two candidate-by-template similarity matrices, masked by term constraints and by family mention."""
        terms, candidate_ids, weights, in_vocab, term_ids = self._unit_vectors(
            hashes, lengths
        )
        posting_counts = np.diff(self._lists)[term_ids]
        postings = concat_ranges(self._lists[term_ids], posting_counts)
        entries = np.repeat(in_vocab, posting_counts)
        flat_indices = (
            candidate_ids[entries] * len(self._norms) + self._template[postings]
        )
        dot_products = np.bincount(
            flat_indices,
            weights[entries] * self._weight[postings],
            len(lengths) * len(self._norms),
        )
        cosines = dot_products.reshape(len(lengths), -1).round(_SIMILARITY_DECIMALS)
        is_compatible, is_related = self._distinctions.compare(
            terms, candidate_ids, len(lengths)
        )
        return cosines * is_compatible, cosines * is_related


def detect_license(
    text: Column | str, templates: Templates = TEMPLATES, threshold: float = 0.7
) -> Column:
    """Return a struct of the detected ``license`` and its cosine ``similarity`` to the template, or null if none.

    ``templates`` are (license, template text) pairs. Ties go to the earlier notice and the earlier template.
    A text that only has notices of unknown licenses gets ``NOASSERTION`` and a null similarity.
    """
    index = TemplateIndex(templates)
    return make_text_udf(lambda texts: index.notices(texts, threshold), _NOTICE_SCHEMA)(
        coalesce(text, lit(""))
    )


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.7
) -> DataFrame:
    """Return each file's ``license``, ``similarity``, ``origin`` and the ``license_path`` that declares the license.

    ``files`` has ``doc_id``, ``text`` and a slash-separated ``path``, which should start with the repository.
    ``origin`` is ``header`` or ``license_file`` for a file's own notice, otherwise ``inherited`` or ``none``. A license
    file that matches no template, including an empty one, yields ``NOASSERTION`` and overrides those in ancestor
    directories. If a directory has several license files, the best match is used, with ties broken by path. Rows
    with no path are excluded from inheritance. Duplicate rows, IDs and paths are preserved.
    """
    path_segments = expr(
        "filter(split(CAST(path AS STRING), '/'), step -> step NOT IN ('', '.'))"
    )
    df = select_texts(files, col("path"), path_segments.alias("steps"))
    df = df.withColumn("notice", detect_license("text", templates, threshold)).select(
        "doc_id",
        "path",
        "notice.*",
        coalesce(
            try_element_at("steps", lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
        ).alias("is_license_file"),
        expr(
            "IF(size(steps) > 0, array_join(slice(steps, 1, size(steps) - 1), '/'), NULL)"
        ).alias("directory"),
    )
    df = df.withColumn(
        "license",
        expr(f"coalesce(license, IF(is_license_file, '{UNRECOGNISED_LICENSE}', NULL))"),
    )
    df = materialize(df)
    origin_expr = """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header'
                     WHEN nearest IS NOT NULL THEN 'inherited' ELSE 'none' END"""
    return df.join(
        prepare_for_skew_join(_find_nearest_license_files(df)), "directory", "left"
    ).select(
        "doc_id",
        "path",
        *named_columns(
            license="coalesce(license, nearest.license)",
            similarity="IF(license IS NULL, nearest.similarity, similarity)",
            origin=origin_expr,
            license_path="IF(license IS NULL, nearest.path, path)",
        ),
    )


def _term_frequencies(
    hashes: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, row ID and sublinear TF (1 + log count) of each row's unigrams and bigrams, sorted by term."""
    bigram_starts = np.flatnonzero(row_ids[:-1] == row_ids[1:])
    terms, row_ids, counts = term_counts(
        np.append(hashes, hash_ngrams(hashes, 2)[bigram_starts]),
        np.append(row_ids, row_ids[bigram_starts]),
    )
    return terms, row_ids, 1 + np.log(counts)


def _find_nearest_license_files(df: DataFrame) -> DataFrame:
    best_match = (
        "min(struct(-coalesce(similarity, 0) AS rank, path, license, similarity))"
    )
    license_files = (
        df.filter("is_license_file")
        .groupBy(*named_columns(ancestor="directory"))
        .agg(*named_columns(file=best_match))
    )
    depth_expr = "explode(sequence(0, IF(directory = '', 0, size(split(directory, '/'))))) AS depth"
    directories = (
        df.select("directory").dropna().distinct().selectExpr("directory", depth_expr)
    )
    ancestors = directories.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    licensed_ancestors = ancestors.join(
        prepare_for_skew_join(license_files), "ancestor"
    )
    return licensed_ancestors.groupBy("directory").agg(
        *named_columns(nearest="max_by(file, depth)")
    )
