"""Detect the licence of every file in a set of repositories or sites. No Python code runs on executors.

Candidate notices are the lines and blank-line-separated blocks, anywhere in a file, that could match a template. For
licence files they also include the full text and each section between horizontal rules. Notices are deduplicated, then
scored against all templates by cosine similarity of sparse TF-IDF vectors. A file without a licence of its own
inherits from the nearest enclosing directory that has a licence file.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from visitloom.llm.expressions import let
from visitloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from visitloom.llm.tables import named, text_or_empty
from visitloom.operators.joins import lookup_join, salted_lookup_join
from visitloom.sources.scratch import materialize

MIN_COSINE_SIMILARITY = 0.7
HIGH_CONFIDENCE_COSINE = 0.85
UNKNOWN_LICENSE = "NOASSERTION"
MAX_BROADCAST_CHARACTERS = 8_000_000

# Boilerplate words that surround the licence name in any notice. They are excluded from the TF-IDF vectors.
STOP_WORDS = (
    "a",
    "and",
    "are",
    "available",
    "code",
    "content",
    "details",
    "distributed",
    "file",
    "for",
    "identifier",
    "is",
    "it",
    "licence",
    "licenced",
    "license",
    "licensed",
    "of",
    "project",
    "published",
    "released",
    "see",
    "software",
    "spdx",
    "terms",
    "the",
    "this",
    "under",
    "v",
    "version",
    "work",
)
_LICENSING_TERM = r"licen|^(spdx|under)$"
_LICENSE_FILE_NAME = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w.-]*+|\.(txt|md|rst|lesser))?$"
)
_BLANK_LINE = r"\n[ \t\r]*+\n"
_HORIZONTAL_RULE = r"\n[ \t]*+[-=*_]{3,}+[ \t\r]*+(?=\n)"

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    files: DataFrame,
    templates: Templates = TEMPLATES,
    min_cosine: float = MIN_COSINE_SIMILARITY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Detect the licence for every row, including duplicates, of a DataFrame with ``repo``, ``path`` and ``text``.

    Returns the ``keep`` columns, then ``repo``, ``path``, ``license``, its ``cosine`` similarity, the ``license_path``
    it was read from, and ``is_inherited``. The last four are null if no licence applies, and replace any ``keep``
    columns with the same names.

    Projects list their own licence before those of bundled code, so the match is chosen from the first section with a
    high-confidence match, falling back to the whole file. Matches are ranked by highest cosine, then earliest notice.
    Any licence takes precedence over a bare "All rights reserved". Multiple licence files in a directory are ranked by
    highest cosine, then smallest identifier and path. A licence file that matches no template is ``NOASSERTION`` and
    overrides those in ancestor directories, since its terms are unknown. Null text is treated as empty, a null path as
    a file in the root directory, and all null repositories as the same repository.
    """
    path_parts = F.filter(
        split(coalesce("path", lit("")), "/"), lambda part: ~part.isin("", ".")
    )
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_NAME), lit(False)
    )
    keep = list(dict.fromkeys([*keep, "repo", "path"]))
    listing = files.select(
        struct(*map(named, keep)).alias("kept"),
        monotonically_increasing_id().alias("file_id"),
        "repo",
        let(
            path_parts,
            lambda parts: F.slice(parts, 1, greatest(size(parts) - 1, lit(0))),
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        _extract_notices(
            text_or_empty(),
            is_license_file,
            _Prefilter(files.sparkSession, templates, min_cosine),
        ).alias("notices"),
    )
    listing = materialize(listing, "file-listing")
    detected = materialize(
        _detect_file_licenses(listing, templates, min_cosine), "own-licenses"
    )
    inherited = _resolve_inherited_licenses(
        listing.select("repo", "directory").distinct(),
        detected.where("is_license_file"),
    )

    joined = listing.drop("notices").join(
        detected.select("file_id", "own"), "file_id", "left"
    )
    joined = salted_lookup_join(
        joined, inherited, ["repo", "directory"], spread_by="file_id"
    )
    effective_license = coalesce("own", "inherited")
    license_cols = {
        name: effective_license[name] for name in ("license", "cosine", "license_path")
    }
    license_cols["is_inherited"] = when(
        effective_license.isNotNull(), col("own").isNull()
    )
    passthrough_cols = [
        col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in license_cols
    ]
    return joined.select(
        *passthrough_cols, *(value.alias(name) for name, value in license_cols.items())
    )


def find_closest_templates(
    notices: DataFrame, templates: Templates = TEMPLATES
) -> DataFrame:
    """Return the closest ``license`` and its ``cosine`` per ``notice_id`` whose ``text`` shares a term with a template.

    Term weight is (1 + ln tf) * ln((n + 1) / df), where df of the n licences use the term. Unknown terms have df = 1.
    """
    postings = _build_postings(notices.sparkSession, templates)
    if (
        sum(len(text) for texts in templates.values() for text in texts)
        <= MAX_BROADCAST_CHARACTERS
    ):
        postings = broadcast(postings)
    tf_idf = col("tf") * coalesce("idf", log(lit(len(templates) + 1)))
    terms = lookup_join(
        _compute_term_frequencies(notices, "notice_id"), postings, ["term"]
    ).withColumn("own_weight", tf_idf)

    # Append the notice itself as a posting with a null licence, so the same aggregation also gives its squared norm.
    notice_weight = col("own_weight")
    self_posting = struct(
        lit(None).cast("string").alias("license"),
        lit(0).alias("nth"),
        notice_weight.alias("weight"),
    )
    weight_pairs = terms.select(
        "notice_id",
        notice_weight,
        inline(array_append(coalesce("postings", array()), self_posting)),
    )
    dot_products = weight_pairs.groupBy("notice_id", "license", "nth").agg(
        F.sum(notice_weight * col("weight")).alias("dot")
    )
    is_template = col("license").isNotNull()
    best_matches = dot_products.groupBy("notice_id").agg(
        F.min(when(is_template, struct(-F.round("dot", 9), "license", "dot"))).alias(
            "best"
        ),
        sqrt(F.max(when(~is_template, col("dot")))).alias("length"),
    )
    cosine = F.round(col("best.dot") / col("length"), 6)
    return best_matches.where(col("best").isNotNull()).select(
        "notice_id", "best.license", cosine.alias("cosine")
    )


class _Prefilter:
    """Predicates that filter out passages that can't match any template, so they are never scored.

    A passage's cosine is bounded by the norm of the template's unit vector restricted to their shared terms. A passage
    must therefore contain a cue: one of a template's highest-weighted words, selected until the norm of the remaining
    terms is below ``min_cosine``. Numbers are cues only for templates with no words, since "version 1.2" doesn't
    identify a licence despite its similarity to "GFDL 1.2". An isolated abbreviation is also rejected unless the
    passage mentions licensing, since "mit" and "sa" are ordinary words.
    """

    def __init__(
        self, spark: SparkSession, templates: Templates, min_cosine: float
    ) -> None:
        # Allow a tolerance, since cosines are rounded to six decimal places before they are compared.
        self._least_square = max(min_cosine - 1e-6, 0.0) ** 2
        template_window = Window.partitionBy("license", "nth")
        is_word = col("term").rlike(r"^\p{L}")
        cumulative_sq_norm = F.sum(col("weight") ** 2).over(
            template_window.orderBy(is_word, "weight", "term")
        )
        is_cue = (cumulative_sq_norm >= self._least_square) & (
            is_word | ~F.max(is_word).over(template_window)
        )
        weights = _build_postings(spark, templates).select("term", inline("postings"))
        template_terms = weights.select(
            "term", is_cue.alias("is_cue"), xxhash64("license", "nth").alias("template")
        )
        terms = (
            template_terms.groupBy("term")
            .agg(F.max("is_cue"), collect_list("template"))
            .collect()
        )
        self._known = [term for term, _, _ in terms]
        self._cues = [term for term, is_cue_term, _ in terms if is_cue_term]
        index_json = json.dumps({term: template_ids for term, _, template_ids in terms})
        self._used_by = from_json(lit(index_json), "map<string, array<long>>")
        words = {
            word
            for texts in templates.values()
            for text in texts
            for word in re.findall(r"[^\W\d_]+", text)
        }
        template_texts = {
            text.strip() for texts in templates.values() for text in texts
        }
        self._abbreviations = sorted(
            word.lower() for word in words - template_texts if word.isupper()
        )

    def has_cue(self, text: Column) -> Column:
        return self._holds_cue(_terms(text))

    def may_match(self, passage: Column) -> Column:
        def is_candidate(terms: Column) -> Column:
            return (
                self._holds_cue(terms)
                & self._is_known_enough(terms)
                & ~self._is_stray_word(terms)
            )

        return let(_terms(passage), is_candidate)

    def _is_stray_word(self, terms: Column) -> Column:
        known_terms = array_distinct(
            F.filter(terms, lambda term: term.isin(self._known))
        )
        template_ids = flatten(transform(known_terms, lambda term: self._used_by[term]))
        no_cooccurring_terms = size(template_ids) == size(array_distinct(template_ids))
        is_isolated_abbreviation = no_cooccurring_terms & exists(
            known_terms, lambda term: term.isin(self._abbreviations)
        )
        return is_isolated_abbreviation & ~exists(
            terms, lambda term: term.rlike(_LICENSING_TERM)
        )

    def _holds_cue(self, terms: Column) -> Column:
        return exists(terms, lambda term: term.isin(self._cues))

    def _is_known_enough(self, terms: Column) -> Column:
        """Check whether enough terms are in the template vocabulary for the cosine threshold to be reachable.

        Out-of-vocabulary terms have the highest idf and only increase the norm, while (1 + ln tf)^2 <= 4 / e * tf.
        """
        known_bound = (
            4 / math.e * size(F.filter(terms, lambda term: term.isin(self._known)))
        )
        n_unknown = size(
            array_distinct(
                F.filter(terms, lambda term: ~term.isin(*self._known, *STOP_WORDS))
            )
        )
        return known_bound * (1 - self._least_square) >= n_unknown * self._least_square


def _extract_notices(
    text: Column, is_license_file: Column, prefilter: _Prefilter
) -> Column:
    """Extract candidate notices per section. Only licence files have multiple sections, with the full text as the last."""

    def extract_from_section(section: Column) -> Column:
        passages = F.filter(
            concat(split(section, _BLANK_LINE), split(section, "\n")),
            prefilter.may_match,
        )
        return array_distinct(
            concat(when(is_license_file, array(section)).otherwise(array()), passages)
        )

    license_sections = array_distinct(array_append(split(text, _HORIZONTAL_RULE), text))
    sections = (
        when(is_license_file, license_sections)
        .when(prefilter.has_cue(text), array(text))
        .otherwise(array())
    )
    return transform(sections, extract_from_section)


def _terms(text: Column) -> Column:
    """Tokenize text into lowercase words and version numbers, normalizing versions such as 2.0 to 2."""
    return regexp_extract_all(
        regexp_replace(lower(text), r"\.0\b", ""), lit(r"\p{L}+|\d+(?:\.\d+)?"), 0
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    terms = texts.select(*keys, explode(_terms(col("text"))).alias("term"))
    terms = terms.where(~col("term").isin(*STOP_WORDS))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_postings(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build an inverted index of the templates: each term with its ``idf`` and its L2-normalized weight per template."""
    template_map = from_json(
        lit(json.dumps(dict(templates))), "map<string, array<string>>"
    )
    texts = spark.range(1, numPartitions=1).select(
        explode(template_map).alias("license", "texts")
    )
    terms = _compute_term_frequencies(
        texts.select("license", posexplode("texts").alias("nth", "text")),
        "license",
        "nth",
    )
    idf = log(
        (len(templates) + 1)
        / size(collect_set("license").over(Window.partitionBy("term")))
    )
    tf_idf = col("tf") * col("idf")
    norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("license", "nth")))
    weighted = terms.withColumn("idf", idf).withColumn("weight", tf_idf / norm)
    return weighted.groupBy("term", "idf").agg(
        collect_list(struct("license", "nth", "weight")).alias("postings")
    )


def _detect_file_licenses(
    listing: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return the files that declare a licence, with the match in an ``own`` struct that sorts best match first."""
    sections = listing.select(
        "file_id", posexplode("notices").alias("section", "texts")
    )
    notices = sections.select(
        "file_id", "section", posexplode("texts").alias("nth", "text")
    )
    notices = notices.withColumn("notice_id", unhex(md5("text")))
    matches = find_closest_templates(
        notices.select("notice_id", "text").distinct(), templates
    )
    matches = matches.where(col("cosine") >= min_cosine)
    matched_notices = salted_lookup_join(
        notices.drop("text"), matches, ["notice_id"], "inner", spread_by="file_id"
    )
    is_reserved = col("license") == ALL_RIGHTS_RESERVED
    is_high_confidence = col("cosine") >= HIGH_CONFIDENCE_COSINE
    rank = (when(is_reserved, 2).otherwise(0) - col("cosine")).alias("rank")
    precedence = struct(
        is_reserved,
        ~is_high_confidence,
        when(is_high_confidence, col("section")),
        rank,
        "section",
        "nth",
    )
    best_matches = matched_notices.groupBy("file_id").agg(
        min_by(struct(rank, "license", "cosine"), precedence).alias("best")
    )

    unknown = struct(
        lit(3.0).alias("rank"),
        lit(UNKNOWN_LICENSE).alias("license"),
        lit(None).alias("cosine"),
    )
    own_license = coalesce("best", when(col("is_license_file"), unknown)).withField(
        "license_path", col("kept.path")
    )
    candidates = (
        listing.where(size("notices") > 0)
        .join(best_matches, "file_id", "left")
        .withColumn("own", own_license)
    )
    return candidates.where(col("own").isNotNull()).select(
        "file_id", "repo", "directory", "is_license_file", "own"
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each directory's ``inherited`` licence from the nearest licence file in that directory or an ancestor."""
    declared = license_files.groupBy("repo", col("directory").alias("ancestor")).agg(
        F.min("own").alias("declared")
    )
    ancestors = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", lit(1), col("depth"))
    )
    licensed_ancestors = salted_lookup_join(
        ancestors, declared, ["repo", "ancestor"], "inner", spread_by="directory"
    )
    return licensed_ancestors.groupBy("repo", "directory").agg(
        max_by("declared", "depth").alias("inherited")
    )
