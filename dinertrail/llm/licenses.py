"""Detect licences using the Dice coefficient between sets of word bigrams.

A licence is usually a small part of a document, so templates are compared with every span of consecutive segments
(sentences and lines). Three exact filters prune nearly all of these comparisons. To reach the threshold, a span must
contain one of a few anchor words, the template must be about the same size as the span, and the document must contain
enough of the template's bigrams.
"""

from __future__ import annotations

import collections
import itertools
import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from dinertrail.llm.columns import let, null_to_empty
from dinertrail.llm.license_templates import LicenseTemplate, load_standard_templates
from dinertrail.operators.reshape import with_columns_evaluated_once

MIN_DICE_PERCENT = 85

_LICENSE_FIELDS = ("license", "category")
_TEMPLATES_SCHEMA = (
    "array<struct<license: string, category: string, bigrams: array<string>>>"
)
_SPANS_SCHEMA = "array<struct<first: int, anchored: boolean, bigrams: array<string>>>"
_MATCH_SCHEMA = "struct<common: int, dice: double, license: string, category: string>"
_FINDINGS_SCHEMA = f"array<struct<dice: double, match: {_MATCH_SCHEMA}, brevity: int, first: int, last: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Detect licences in the full ``text`` of each row, in a single pass and without a shuffle.

    Text is normalised to lower-case alphanumeric tokens, so comment markers, punctuation and line wrapping are
    ignored. Each span of sentences and lines, from a single one to the whole text, is matched to its most similar
    template if their Dice coefficient reaches ``percent``. Among overlapping matches of similar size, only the
    highest-scoring one is kept, so that part of one licence is not mistaken for a related licence.

    Each input row produces one output row, including duplicates and rows with a null id. A null or empty text has no
    licence, and empty input produces no rows. Ties go to the licence whose name sorts last.

    Returns:
        ``doc_id``; the ``license``, ``category`` and ``dice`` of the match with the most shared bigrams, all null
        if there is no match; and the sorted ``licenses`` of all matches.
    """
    template_bigrams = [
        (template, _extract_template_bigrams(template.text))
        for template in templates or load_standard_templates()
    ]
    anchors = from_json(
        lit(
            json.dumps(
                _select_anchor_words(
                    [bigrams for _, bigrams in template_bigrams], percent
                )
            )
        ),
        "array<string>",
    )
    template_records = [
        {**template._asdict(), "bigrams": sorted(map(" ".join, bigrams))}
        for template, bigrams in template_bigrams
    ]
    templates_col = from_json(lit(json.dumps(template_records)), _TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in template_records for bigram in template["bigrams"]}
    )
    text = null_to_empty("text")

    def match_candidates(candidates: Column) -> Column:
        return when(
            F.size(candidates) > 0,
            _resolve_overlapping_matches(
                _find_matching_spans(
                    _split_sentences(text, anchors), candidates, percent
                )
            ),
        )

    def find_matches(words: Column) -> Column:
        known_bigrams = array_intersect(
            _extract_bigrams(words),
            from_json(lit(json.dumps(vocabulary)), "array<string>"),
        )
        candidates = let(
            known_bigrams,
            lambda bigrams: _within_reach(bigrams, templates_col, percent),
        )
        return when(arrays_overlap(words, anchors), let(candidates, match_candidates))

    scanned_docs = with_columns_evaluated_once(
        docs.select("doc_id", "text"), {"matches": let(_tokenize(text), find_matches)}
    )
    best_match = array_max("matches")
    return scanned_docs.select(
        "doc_id",
        *[best_match[name].alias(name) for name in (*_LICENSE_FIELDS, "dice")],
        sort_array(array_distinct(coalesce("matches.license", array()))).alias(
            "licenses"
        ),
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(r"[\p{L}\p{N}]+"), 0
    )


def _extract_template_bigrams(text: str) -> set[tuple[str, str]]:
    return set(
        itertools.pairwise(
            re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        )
    )


def _select_anchor_words(
    template_bigrams: Sequence[set[tuple[str, str]]], percent: int
) -> list[str]:
    """Greedily select long words until no template can be matched without at least one of them."""
    word_counts = collections.Counter(
        word for bigrams in template_bigrams for word in set(itertools.chain(*bigrams))
    )
    anchors: set[str] = set()
    for bigrams in template_bigrams:
        while uncovered := [bigram for bigram in bigrams if anchors.isdisjoint(bigram)]:
            if 200 * len(uncovered) < percent * (len(uncovered) + len(bigrams)):
                break
            anchors.add(
                max(
                    itertools.chain(*uncovered),
                    key=lambda word: (len(word), word_counts[word], word),
                )
            )
    return sorted(anchors)


def _extract_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return array_distinct(
        transform(next_words, lambda word, index: concat(words[index], lit(" "), word))
    )


def _meets_dice_threshold(
    n_shared: Column, size: Column, template: Column, percent: int
) -> Column:
    """Check whether a set of ``size`` bigrams, ``n_shared`` of them in the template, meets the Dice threshold."""
    return (n_shared > 0) & (
        200 * n_shared >= percent * (size.cast("bigint") + F.size(template["bigrams"]))
    )


def _within_reach(bigrams: Column, templates: Column, percent: int) -> Column:
    """Return the templates that some subset of ``bigrams`` matches. The intersection is the best-scoring subset."""

    def can_match(template: Column) -> Column:
        intersection_size = F.size(array_intersect(template["bigrams"], bigrams))
        return let(
            intersection_size,
            lambda n_shared: _meets_dice_threshold(
                n_shared, n_shared, template, percent
            ),
        )

    return F.filter(templates, can_match)


def _split_sentences(text: Column, anchors: Column) -> Column:
    """Split text into sentence and line segments. ``joint`` is the bigram that links a segment to the previous one."""

    def annotate_segments(segments: Column) -> Column:
        return transform(
            segments,
            lambda words, index: struct(
                index.alias("no"),
                arrays_overlap(words, anchors).alias("anchored"),
                _extract_bigrams(words).alias("bigrams"),
                concat_ws(
                    " ", element_at(get(segments, index - 1), -1), words[0]
                ).alias("joint"),
            ),
        )

    tokenized_segments = transform(split(text, r"\n|(?<=[.!?])\s"), _tokenize)
    return let(
        F.filter(tokenized_segments, lambda words: F.size(words) > 0), annotate_segments
    )


def _extend_spans(
    segment: Column, previous_spans: Column, max_template_size: Column, percent: int
) -> Column:
    """Return the spans ending at ``segment`` that are still small enough to match a template, longest first.

    Each span contains the bigrams of the next, so two with the same bigram count score identically from here on and
    only the shorter is kept. This bounds the number of spans even when lines repeat.
    """

    def make_span(first: Column, anchored: Column, bigrams: Column) -> Column:
        return struct(
            first.alias("first"), anchored.alias("anchored"), bigrams.alias("bigrams")
        )

    def extend_span(span: Column) -> Column:
        new_bigrams = concat(segment["bigrams"], array(segment["joint"]))
        return make_span(
            span["first"],
            span["anchored"] | segment["anchored"],
            array_union(span["bigrams"], new_bigrams),
        )

    def prune_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            size = F.size(span["bigrams"]).cast("bigint")
            next_span = get(spans, index + 1)
            return (
                200 * max_template_size >= percent * (size + max_template_size)
            ) & ~size.eqNullSafe(F.size(next_span["bigrams"]))

        return F.filter(spans, should_keep)

    new_span = make_span(segment["no"], segment["anchored"], segment["bigrams"])
    return let(
        concat(transform(previous_spans, extend_span), array(new_span)), prune_spans
    )


def _find_matching_spans(segments: Column, templates: Column, percent: int) -> Column:
    """Return each span that matches a template, with its ``first`` and ``last`` segment index.

    Higher-scoring and shorter spans sort later.
    """

    def make_state(spans: Column, findings: Column) -> Column:
        return struct(spans.alias("runs"), findings.alias("finds"))

    def match_span(span: Column, last: Column) -> Column:
        def make_finding(match: Column) -> Column:
            position_fields = (
                (span["first"] - last).alias("brevity"),
                span["first"].alias("first"),
                last.alias("last"),
            )
            return when(
                match.isNotNull(),
                struct(
                    match["dice"].alias("dice"), match.alias("match"), *position_fields
                ),
            )

        return when(
            span["anchored"],
            let(_find_best_match(span["bigrams"], templates, percent), make_finding),
        )

    def scan_segments(max_template_size: Column) -> Column:
        def process_segment(acc: Column, segment: Column) -> Column:
            def score_spans(spans: Column) -> Column:
                new_findings = F.filter(
                    transform(spans, lambda span: match_span(span, segment["no"])),
                    isnotnull,
                )
                return make_state(spans, concat(acc["finds"], new_findings))

            return let(
                _extend_spans(segment, acc["runs"], max_template_size, percent),
                score_spans,
            )

        return aggregate(
            segments,
            make_state(array().cast(_SPANS_SCHEMA), array().cast(_FINDINGS_SCHEMA)),
            process_segment,
        )["finds"]

    return let(
        array_max(transform(templates, lambda template: F.size(template["bigrams"]))),
        scan_segments,
    )


def _resolve_overlapping_matches(findings: Column) -> Column:
    """Keep the highest-scoring match wherever matches of similar size overlap.

    A short notice does not conflict with a long licence text that contains it.
    """

    def conflicts(left: Column, right: Column) -> Column:
        shared_counts = left["match"]["common"], right["match"]["common"]
        overlaps = (left["first"] <= right["last"]) & (right["first"] <= left["last"])
        return overlaps & (2 * least(*shared_counts) > greatest(*shared_counts))

    def add_if_no_conflict(acc: Column, finding: Column) -> Column:
        return when(
            exists(acc, lambda other: conflicts(finding, other)), acc
        ).otherwise(concat(acc, array(finding)))

    return aggregate(
        sort_array(findings, asc=False),
        array().cast(_FINDINGS_SCHEMA),
        add_if_no_conflict,
    )["match"]


def _find_best_match(bigrams: Column, templates: Column, percent: int) -> Column:
    size = F.size(bigrams)

    def passes_size_filter(template: Column) -> Column:
        """Check the threshold using the smaller set's size as an upper bound on the intersection."""
        return _meets_dice_threshold(
            least(size, F.size(template["bigrams"])), size, template, percent
        )

    def score_template(template: Column, n_shared: Column) -> Column:
        dice = (2 * n_shared / (size + F.size(template["bigrams"]))).alias("dice")
        match = struct(
            n_shared.alias("common"),
            dice,
            *[template[name].alias(name) for name in _LICENSE_FIELDS],
        )
        return when(
            _meets_dice_threshold(n_shared, size, template, percent),
            struct(dice, match.alias("match")),
        )

    def select_best(candidates: Column) -> Column:
        shared_counts = transform(
            candidates,
            lambda template: F.size(array_intersect(template["bigrams"], bigrams)),
        )
        return array_max(zip_with(candidates, shared_counts, score_template))["match"]

    return let(F.filter(templates, passes_size_filter), select_best)
