from __future__ import annotations

import itertools
import random
import re

from dinertrail.llm import queries
from dinertrail.llm.license_templates import LicenseTemplate, load_standard_templates
from dinertrail.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    make_random_text,
    read_table_rows,
)
from tests.support import assert_rows

TEMPLATES = load_standard_templates()
LONGEST_TEXT_BY_LICENSE = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda template: len(template.text))
}
FULL_LICENSE_TEXTS = {
    name: text for name, text in LONGEST_TEXT_BY_LICENSE.items() if "\n" in text
}


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(itertools.pairwise(re.findall(r"[a-z0-9]+", text.lower())))


def test_detects_every_template_embedded_in_other_text(spark):
    rows = [
        (
            doc_id,
            f"{make_random_text(0, 300)}\n{template.text}\n{make_random_text(1, 300)}",
        )
        for doc_id, template in enumerate(TEMPLATES)
    ]
    licenses_df = scan_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "license", "category"
    )
    assert_rows(
        licenses_df,
        [
            (doc_id, template.license, template.category)
            for doc_id, template in enumerate(TEMPLATES)
        ],
    )


def test_distant_anchor_word_does_not_prevent_detection(spark):
    layouts = ["{text}\n{prose}\n{aside}", "{aside}\n{prose}\n{text}{prose}\n{aside}"]
    layouts += ["{aside} {prose}. {flat} {prose}"]
    filler_texts = {
        "prose": make_random_text(0, 109),
        "aside": "Version 2 was released and distributed in May.",
    }
    cases = [
        (name, layout.format(text=text, flat=" ".join(text.split()), **filler_texts))
        for (name, text), layout in itertools.product(
            FULL_LICENSE_TEXTS.items(), layouts
        )
    ]
    licenses_df = scan_licenses(
        make_documents_df(spark, enumerate(text for _, text in cases))
    ).drop("category")
    assert_rows(
        licenses_df,
        [(doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(cases)],
    )


def test_detects_two_licenses_in_one_document_without_false_positives(spark):
    cases = list(
        itertools.product(
            itertools.permutations(FULL_LICENSE_TEXTS, 2),
            ["", f"\n{make_random_text(0, 109)}\n\n"],
        )
    )
    texts = [
        separator.join(FULL_LICENSE_TEXTS[name] for name in pair)
        for pair, separator in cases
    ]
    licenses_df = scan_licenses(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "dice", "licenses"
    )
    assert_rows(
        licenses_df,
        [(doc_id, 1.0, sorted(pair)) for doc_id, (pair, _) in enumerate(cases)],
    )


def test_detects_multiline_licenses_and_nested_notices(spark):
    # The license texts are deliberately modified for this test and are not the official wording.
    first_paragraph, rest = LONGEST_TEXT_BY_LICENSE["MIT"].split("\n\n", 1)
    bsd_variant = LONGEST_TEXT_BY_LICENSE["BSD-2-Clause"].replace(
        "COPYRIGHT HOLDER", "AUTHOR"
    )
    cases = {
        "\n\n".join(LONGEST_TEXT_BY_LICENSE["GPL-2.0"].split()): ["GPL-2.0"],
        "\n".join([first_paragraph, *["page break"] * 2000, rest]): ["MIT"],
        f"{first_paragraph}\nAll rights reserved.\n{rest}": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        bsd_variant
        + LONGEST_TEXT_BY_LICENSE["BSD-3-Clause"]: ["BSD-2-Clause", "BSD-3-Clause"],
        "This work is licensed under CC BY-\nNC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    }
    texts = [
        f"It was released.\n{make_random_text(0, 300)}\n{text}\n{make_random_text(1, 300)}"
        for text in cases
    ]
    licenses_df = scan_licenses(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "licenses"
    )
    assert_rows(licenses_df, list(enumerate(cases.values())))


def test_finds_line_range_with_highest_dice_score(spark):
    # The license texts are deliberately corrupted for this test and are not the official wording.
    rng = random.Random(0)
    template_bigrams = [bigrams(text) for text in FULL_LICENSE_TEXTS.values()]
    texts = [
        f"It was released.\n{make_random_text(0, 9)}\n{replace_random_words(text, seed, rng.randint(0, len(text) // 40))}\n{make_random_text(1, 5)}"
        for seed, text in enumerate([*FULL_LICENSE_TEXTS.values()] * 4)
    ]

    def compute_max_dice(lines: list[str]) -> float:
        range_bigrams = (
            bigrams(" ".join(lines[start:end]))
            for start, end in itertools.combinations(range(len(lines) + 1), 2)
        )
        return max(
            2 * len(candidate & reference) / (len(candidate) + len(reference))
            for candidate in range_bigrams
            for reference in template_bigrams
        )

    best_scores = [
        compute_max_dice(re.split(r"\n|(?<=[.!?])\s", text)) for text in texts
    ]
    assert 10 < sum(dice >= 0.85 for dice in best_scores) < 35
    templates = [
        LicenseTemplate(name, "any", text) for name, text in FULL_LICENSE_TEXTS.items()
    ]
    licenses_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates
    ).select("doc_id", "dice")
    assert_rows(
        licenses_df,
        [
            (doc_id, dice if dice >= 0.85 else None)
            for doc_id, dice in enumerate(best_scores)
        ],
    )


def test_handles_notices_headers_and_edge_cases(spark):
    header = "\n".join(
        f" * {line}" for line in LONGEST_TEXT_BY_LICENSE["BSD-3-Clause"].splitlines()
    )
    cases = {
        f"/* Copyright 2020 Nobody. All rights reserved.\n{header}\n */\n{make_random_text(0, 500)}": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Enjoy! RELEASED under the MIT licence. Thanks.": ["MIT"],
        f"{make_random_text(0, 100_000)}\n# SPDX-License-Identifier: Apache-2.0": [
            "Apache-2.0"
        ],
        "She was licensed under the state's driving rules.": [],
    }
    docs_df = make_documents_df(spark, [*enumerate(cases), *EDGE_CASE_DOCUMENTS])
    licenses_df = scan_licenses(docs_df)
    assert_native_plan(licenses_df)
    assert get_executed_plan(licenses_df).count("Exchange") == get_executed_plan(
        docs_df
    ).count("Exchange")
    expected = [
        *enumerate(cases.values()),
        *[(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS],
    ]
    assert_rows(
        licenses_df.drop("category", "dice"),
        [
            (doc_id, next(iter(licenses), None), licenses)
            for doc_id, licenses in expected
        ],
    )


def test_pruning_does_not_change_scores(spark):
    rng = random.Random(0)
    normalized_texts = [
        " ".join(re.findall(r"\w+", rng.choice(TEMPLATES + TEMPLATES[7::7] * 9).text))
        for _ in range(200)
    ]
    texts = [
        replace_random_words(text, text, rng.randint(0, len(text.split()) // 5))
        for text in normalized_texts
    ]
    template_bigrams = [bigrams(template.text) for template in TEMPLATES]
    best_scores = [
        max(
            2 * len(candidate & reference) / (len(candidate) + len(reference))
            for reference in template_bigrams
        )
        for candidate in map(bigrams, texts)
    ]
    assert 20 < sum(dice >= 0.75 for dice in best_scores) < 190
    licenses_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), percent=75
    ).select("doc_id", "dice")
    assert_rows(
        licenses_df,
        [
            (doc_id, dice if dice >= 0.75 else None)
            for doc_id, dice in enumerate(best_scores)
        ],
    )


def test_handles_ties_and_empty_input(spark):
    tied_templates = [LicenseTemplate(name, "own", "free for all") for name in "BA"]
    assert_rows(
        scan_licenses(make_documents_df(spark, [(1, "Free for all")]), tied_templates),
        [(1, "B", "own", 1.0, ["B"])],
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_query_detects_notices_in_stored_documents(spark, corpus_dir):
    license_by_notice = {template.text: template.license for template in TEMPLATES}
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    licensed_docs = {
        doc_id: license_by_notice[line]
        for doc_id, text in rows
        for line in text.split("\n")
        if line in license_by_notice
    }
    unlicensed_docs = {
        doc_id: None
        for doc_id, text in rows
        if not re.search("(?i)licen|reserved", text)
    }
    actual = dict(
        queries.document_licenses(spark, corpus_dir)
        .select("doc_id", "license")
        .collect()
    )
    assert (
        len(actual) == len(rows)
        and len(set(licensed_docs.values())) > 2
        and (licensed_docs | unlicensed_docs).items() <= actual.items()
    )
